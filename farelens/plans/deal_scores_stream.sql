-- Scores appended by the stream equal the batch scores (reference SQL for deal_scores_stream).
SELECT * FROM deal_scores

-- Events appended by the stream over the whole table equal the batch events (reference SQL for price_drop_events_stream).
SELECT * FROM price_drop_events

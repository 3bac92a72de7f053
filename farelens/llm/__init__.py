"""Jobs that prepare text for training language models: tokens, near copies, mixing, scoring, secrets."""

"""Structured Streaming jobs: continuous scoring, price-drop events, alerts and incremental loads.

Each job reads a raw table as a file stream, keeps its progress in its own
checkpoint folder, and writes to its own table. Jobs that write through
``foreachBatch`` key each micro-batch's output by batch id and overwrite only
that key, so a batch replayed after a failure replaces its own output instead
of adding to it.
"""

"""Structured Streaming jobs.

Each job consumes a stream of landed files with ``foreachBatch``. Every write
a batch makes is keyed by its batch id and overwrites only that batch's own
output, and state is read only from earlier batches, so a batch replayed after
a stop (Spark re-runs the last uncommitted batch from its checkpoint) yields
the same rows again instead of doubling them. Progress lives in the query's
checkpoint location; a restart resumes after the last committed batch.
"""

"""Structured Streaming versions of the jobs.

Each job builds a streaming query over a growing source (new files of a
table, or a Kafka topic), keeps its state in a checkpoint, and writes every
micro-batch idempotently into a changelog folder (one sub-folder per batch
id, overwritten if the batch is replayed after a failure). The job function
runs the query to the end of the available input and returns the final
result read back from the changelog; ``checkpoint=`` resumes an earlier run.
"""

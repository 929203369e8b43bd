"""Structured Streaming versions of the incremental jobs.

Every job reads a folder of parquet files as a stream with a declared
schema and writes through ``foreachBatch``. Each micro-batch writes its own
output partition ``batch_id=<n>`` with overwrite, so replaying a batch after a
restart replaces exactly what that batch wrote: output is exactly-once given
the checkpoint. Current tables are views over those partitions, so no batch
rewrites the whole table.
"""

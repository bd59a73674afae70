"""Streaming jobs that incrementally update tables as new input files arrive.

Late data is never dropped, so there are no watermarks. Replaying a micro-batch after a restart is
idempotent, in one of two ways:

- Plain aggregations use Spark's on-disk state store and emit the full new value of each changed
  key, which is upserted into the table.
- Jobs that join to static tables run in `foreachBatch`, where Spark can split skewed join keys, and
  store the batch ID with the rows that the batch wrote.
"""

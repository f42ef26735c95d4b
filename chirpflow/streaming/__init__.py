"""Structured Streaming jobs over the message topic.

Every job reads a stream of raw payloads ``(partition, offset, sent_at,
value)`` (from Kafka in production, or from Parquet files dropped into a
folder), keeps its progress in a checkpoint folder, and writes results so
that a restart after a failure neither loses nor repeats rows:

* per-batch outputs go to ``batch_id=<n>`` folders written with overwrite,
  so a replayed batch replaces its own earlier attempt;
* keyed results are kept as per-batch deltas plus a version compacted
  every few batches from the previous version and the deltas since, so
  compaction is also safe to replay; readers merge the latest version with
  the newer deltas.
"""

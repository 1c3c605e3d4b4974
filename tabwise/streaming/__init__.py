"""Stream jobs: the batch jobs kept current from a stream, surviving stops and restarts.

Each job reads a folder of Parquet files with Structured Streaming and
processes every micro-batch with ``foreachBatch``. A micro-batch first writes
its contribution (a small delta keyed by the epoch id) and then recomputes the
results of the keys it touched from all deltas, replacing only those
partitions of the sink. Replaying an epoch after a failure overwrites the
same delta and the same sink partitions, so the outcome is exactly-once even
though ``foreachBatch`` itself is at-least-once. Progress is in the query's
checkpoint folder; ``availableNow`` triggers process what has landed and stop.
"""

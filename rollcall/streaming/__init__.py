"""Streaming versions of the totals, gates and upserts, on Structured Streaming.

Sources are Parquet folders read as file streams. Aggregations keep their totals in the
state store and, in update mode, hand each micro-batch's changed rows to ``foreachBatch``,
which appends them to a changelog partitioned by batch id. A replayed batch overwrites
its own partition, so the changelog is exactly-once; the current table is the newest
row per key. Append-only outputs use the Parquet file sink, which is exactly-once
through its own log. Progress lives in the checkpoint location, so a restart neither
loses nor double-counts rows.
"""

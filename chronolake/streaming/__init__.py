"""Structured Streaming jobs: exactly-once ingest, a continuously refreshed
rollup, keyed state kept current by upserts, and live dashboard panels.

Every sink is written from ``foreachBatch`` so that a replayed micro-batch
rewrites exactly what its first attempt wrote: outputs are partitioned by
batch id (appends) or by key bucket (upserts) and replaced with dynamic
partition overwrite.
"""

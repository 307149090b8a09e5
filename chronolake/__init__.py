"""chronolake: time-series telemetry analytics on Spark.

Lands vehicle readings into hour-chunked Parquet tables, keeps a per-minute
rollup fresh, compacts and expires old chunks, and answers trend, counter,
alert and table-health queries. Every job is a DataFrame plan; nothing is
collected to the driver except short lists of chunk names.
"""

__all__ = ["session", "schema"]

"""Streaming jobs that incrementally update tables from incoming Parquet files.

Rows may arrive months late and none may be dropped, so no watermark could ever expire Spark's own streaming
state. Each target table therefore serves as the state, and micro-batches are pre-aggregated before being merged in.

Trips, orders and trucks are upserted by rewriting the buckets that contain the incoming keys. Period totals and
task executions are appended to their periods as separate parts, and small parts are compacted periodically.
"""

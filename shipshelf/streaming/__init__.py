"""Materialized views maintained incrementally with Structured Streaming.

Sources can redeliver rows or deliver them days late, and by default this causes no data loss. Spark's state store
could only guarantee that by retaining every row indefinitely. Instead, the views keep their state in date-partitioned
Parquet tables, and each micro-batch reads and updates only the affected partitions. Every view processes batches
idempotently, which makes restarts safe.
"""

"""Structured Streaming jobs that update tables incrementally as new data arrives.

Events can arrive months late and must never be dropped, so a watermark cannot safely evict state.
State is therefore stored in tables rather than on the executors. The tables are partitioned by
date or hash bucket to match their access pattern, and each micro-batch reads and rewrites only
the relevant partitions. Batch processing is idempotent.
"""

"""Structured Streaming jobs that update warehouse tables exactly once, even across restarts.

Events can arrive weeks late and must not be dropped, so a watermark could never evict operator
state. Unbounded state is therefore kept in time-partitioned warehouse tables, and each micro-batch
reads only the partitions it affects.
"""

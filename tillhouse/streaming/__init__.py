"""Tables maintained incrementally by Structured Streaming.

Rows can arrive weeks late and must not be dropped, so a watermark could never evict state. These jobs
therefore keep their state in partitioned Parquet tables, which uses no executor memory. Each
micro-batch reads only the affected partitions and recomputes only the affected keys.
"""

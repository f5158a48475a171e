"""Table storage: the layered Parquet data lake and shared scratch space for running jobs."""

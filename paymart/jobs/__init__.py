"""Batch jobs. Jobs that write Parquet can be rerun after a failure without creating duplicate rows."""

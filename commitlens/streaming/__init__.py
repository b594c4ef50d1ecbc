"""Structured Streaming versions of the incremental jobs.

Sources are landing folders that receive Parquet files as loads and fetches
happen; files are read in arrival order.  Each job keeps its progress (and any
aggregation state) in a checkpoint folder, so a stopped query restarted on the
same checkpoint neither loses nor repeats input.
"""

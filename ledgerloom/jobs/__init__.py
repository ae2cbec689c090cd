"""Jobs that write tables: the daily full refresh and in-place incremental loads."""

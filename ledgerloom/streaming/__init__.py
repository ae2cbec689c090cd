"""Streaming jobs that update metrics incrementally between full refreshes, as rows and files arrive.

Each stream owns a directory with its checkpoint and tables. A micro-batch is applied to a table exactly
once, keyed by batch ID, so a stream can be restarted after stopping or failing at any point. Watermarks
are not used because contracts can arrive months late and must still be counted.
"""

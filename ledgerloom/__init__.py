"""Ledgerloom: Spark ETL from manually maintained sales and finance spreadsheets to a star schema and data marts."""

__version__ = "0.1.0"

"""Readers for input tables, landing directories, CSV exports and XLSX workbooks."""

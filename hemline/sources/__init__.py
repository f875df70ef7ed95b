"""Readers for Parquet tables, database tables, streams and workbook files."""

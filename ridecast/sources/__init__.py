"""Readers that parse tables, CSV files, workbooks and API responses into typed rows."""

"""Regression models fitted for many stations in parallel."""

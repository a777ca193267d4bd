"""Whole jobs: reports, invoicing, billing runs, regulator sync and data quality."""

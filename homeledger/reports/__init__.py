"""Read-only reports on the market, duplicates and data quality."""

"""Data quality reports that flag source data and manually maintained rules for review."""

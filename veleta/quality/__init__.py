"""Data quality reports on missing data, invalid values, revisions and drift in the feed."""

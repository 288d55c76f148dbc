"""PySpark curation, balance tables, upserts and reports for retail banking data."""

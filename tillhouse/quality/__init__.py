"""Data quality audits. Each returns a report without modifying data; its quality gate, if any, raises on failure."""

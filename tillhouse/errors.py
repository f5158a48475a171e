"""Exceptions that callers are expected to handle."""


class DataQualityError(ValueError):
    """Raised when a blocking data quality check fails. The message names the table and the violated rule."""

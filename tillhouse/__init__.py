"""Tillhouse: a Spark pipeline that builds an audited star schema from a shop's nightly CSV exports."""

__version__ = "0.1.0"

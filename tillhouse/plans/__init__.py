"""Scheduled jobs: ingestion, the daily run, backfills, rebuilds and the checklist."""

"""Incremental tables, updated by merging each new export without reprocessing the history."""

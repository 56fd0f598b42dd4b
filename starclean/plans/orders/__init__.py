"""Validation, quarantine and incremental loading of order batches into a star schema."""

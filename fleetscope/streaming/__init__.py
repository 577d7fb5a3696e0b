"""Incremental forms of the audit: history upkeep, log digests and switch rates as streams."""

"""Incremental merge jobs for stored tables. Each job is idempotent and writes only changed rows."""

"""Engagement summaries by member, group, month and state, and an export for publication."""

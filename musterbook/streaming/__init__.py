"""Structured Streaming jobs that incrementally update a stored table as exports arrive.

Each job takes a ``Reports`` instance for its rules and roster, one streaming DataFrame per report, and a folder
for its table and checkpoint. Restarting with the same folder resumes from the checkpoint. No job uses a
watermark, because exports can arrive months late and no rows may be dropped.
"""

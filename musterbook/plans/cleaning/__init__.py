"""Cleaning steps shared by all reports. Each can also run as a standalone job to inspect its output."""

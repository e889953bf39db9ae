"""Drop folder ingestion: convert uploaded workbooks and CSV files into clean files and report tables."""

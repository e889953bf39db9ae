"""Member graph analysis: co-participation and detection of possible duplicate roster records."""

"""Machine learning jobs built on MLlib. Each writes evaluation metrics computed on held-out data."""

"""Feature engineering: build the feature table from the six source tables."""

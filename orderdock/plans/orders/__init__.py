"""Order ingestion from the paginated API: scan, validate, check reject thresholds, load, audit."""

"""Data quality audits for unmatched records, missing data and values that changed in the pipeline."""

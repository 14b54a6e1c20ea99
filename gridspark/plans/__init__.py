"""Lazy transformations from raw data to the five clean tables. ``gridspark.jobs`` validates, runs and writes them."""

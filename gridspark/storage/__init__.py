"""Storage layer: stored tables, exports and the cluster's shared scratch folder."""

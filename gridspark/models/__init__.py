"""Forecasting, classification and scoring models trained on the cleaned tables.

Models are stored in the warehouse and applied as column expressions, so training takes a few
aggregations and scoring runs entirely in the JVM. Training is deterministic.
"""

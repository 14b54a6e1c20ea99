"""Batch jobs that validate input, write warehouse tables and report the results."""

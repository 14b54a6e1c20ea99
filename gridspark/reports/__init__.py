"""The spot, offer and generation report pages.

Each report takes pre-filtered rows from a clean table. Its ``by`` columns group the rows by
selection, so all saved filters can be evaluated in a single pass.
"""

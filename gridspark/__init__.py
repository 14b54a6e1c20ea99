"""Wholesale electricity market analytics on PySpark.

Transforms raw spot price, offer and generation feeds into clean tables, reports, audits and
models. ``Market`` is the main entry point: it exposes every clean table as a lazy DataFrame.
"""

from gridspark.plans.market import Market
from gridspark.reports.selection import Selection

__all__ = ["Market", "Selection"]

"""Reusable DataFrame transformations.

All operators follow two conventions:

* Missing values are null. Use ``sources.tables.replace_nan_with_null`` to normalize a table.
* A *daily* table has at most one row per series and ``obs_date``. Series length is therefore bounded by the date range
  (a century is 36,525 rows) regardless of table size, so a window partitioned by series is safe. Raw feeds have no such
  bound and are only reduced with aggregates that support partial (map-side) aggregation before the shuffle.
"""

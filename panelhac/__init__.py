"""panelhac: panel preparation and per-period hierarchical clustering on Spark.

Every operator takes and returns Spark DataFrames.  The package reshapes wide
indicator tables into an entity x period panel, fills gaps, resolves entity
codes, builds a minimum-total-squared-error agglomerative tree for every
period, cuts it automatically and produces the report tables drawn from the
labelled rows.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

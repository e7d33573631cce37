"""vigil: reporting and alerting jobs on Spark.

Reports compare periods and drill into what drove a change, track metric series
against targets, align one measure across several filters, flag cells by rules
and gate results on data quality.  Alerts turn check results into throttled,
routed messages.  Every job is a lazy DataFrame plan; only a handful of scalars
(resolved dates, gate verdicts) ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

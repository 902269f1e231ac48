"""panelfx: panel-data preparation and policy-effect estimation on Apache Spark.

The library turns raw inputs (a zone-to-exposure crosswalk, a wide monthly value
table, a stream of value releases, zone outlines and flight tracks) into a
validated zone-by-month panel, and fits two-way fixed-effects regressions with
cluster-robust errors on it: difference-in-differences, event studies, trend
breaks, counterfactuals, placebo and robustness checks.  Every pass over rows
runs as a Spark job; only matrices sized by regressors or periods reach the
Spark driver.
"""

__version__ = "0.1.0"

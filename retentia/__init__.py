"""retentia: Spark-native preparation of customer event logs for retention analysis.

The library turns delivered event rows into a clean, deduplicated event log,
checks event quality (rates per account, daily series, gaps, silent periods,
outliers), computes weekly trailing-window count metrics per account, reports
metric coverage and trends, and pivots the latest metric values into a
one-row-per-customer dataset with column statistics.

Every operator is a function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst can push filters to the Parquet scan, prune columns and
plan partial aggregation before each shuffle.
"""

__all__ = ["defaults"]

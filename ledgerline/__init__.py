"""ledgerline: sales-analytics consolidation, quality checks and BI reports on Spark.

The library merges customer, product and sales tables from a primary and a
secondary source system into one clean fact table, checks and reconciles the
data, keeps it current with incremental loads, and computes trend, ranking,
cohort, KPI and level-of-detail reports.  Every job is a function from
DataFrames to a DataFrame, so Catalyst plans it and Spark runs it at scale.
"""

__version__ = "0.1.0"

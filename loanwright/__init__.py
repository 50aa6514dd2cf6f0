"""loanwright: preparing and auditing tabular credit-risk data on Spark.

Operators are plain functions from DataFrames to DataFrames: sentinel cleaning, exact
median/mode imputation, child-table roll-ups and joins, sliced model metrics, profiles,
inferred schemas and validation, drift, and raw CSV/zip ingestion.
"""

__version__ = "0.1.0"

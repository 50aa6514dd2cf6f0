"""Table operators: cleaning, imputation, roll-ups, metrics, profiles, schemas and drift.

Each operator takes DataFrames and returns a DataFrame (or a small fitted value), so they
compose with `DataFrame.transform` and leave planning to Catalyst.
"""

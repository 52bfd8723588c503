"""Operators: DataFrame-to-DataFrame building blocks (running statistics,
reports, orderings, lookup, validation, version merge, regression stages)."""

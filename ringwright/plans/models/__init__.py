"""Models trained on fragment features.

Fragment cardinality is unbounded, so a model is stored as a table with one row per
fragment, and training and scoring are implemented as joins and aggregations.
"""

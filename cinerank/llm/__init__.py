"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole
tables.  Intermediate tables go to the cluster's shared checkpoint folder
(``staging``), so a lost executor never takes results with it.
"""

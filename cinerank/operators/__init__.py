"""DataFrame-in, DataFrame-out operators: profiling, splitting, scoring, ranking,
evaluation, factor models, recommendation and data quality."""

"""Models trained on the order history and evaluated on a time-based holdout.

The forecasts are multiplicative models whose factors are ratios of exact sums. Fitting therefore takes
only a few aggregations at any scale and is deterministic regardless of partitioning.
"""

"""Jobs that train models on the shop's historical data. Each saves its artifacts to its `target` directory.

The predictive jobs train only on data before a cutoff and score the data after it, so their
reported metrics come from an out-of-time holdout set.
"""

"""Models of price, rental duration, demand and customers.

The predictive models train only on data before a cutoff date and are evaluated on later data,
with the actual value alongside each prediction, so every run is also a backtest.
"""

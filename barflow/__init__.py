"""barflow: daily price-bar pipelines on Spark.

Raw OHLCV files are cleaned into typed bars, released month by month, checked
for new or changed content against append-only ledgers, and turned into
per-ticker trend features (previous close, percent return, trend label, moving
averages, rolling volatility) whose incremental runs equal a full recompute.
"""

__version__ = "0.1.0"

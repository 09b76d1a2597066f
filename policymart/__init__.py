"""Insurance customer analytics on Spark: feed loading, a star schema, RFM segments and reports."""

__version__ = "0.1.0"

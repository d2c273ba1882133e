"""Session marts and regional TV advertising analytics on Spark."""

__version__ = "0.1.0"

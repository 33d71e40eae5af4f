"""Backtesting, training and monitoring of per-series sales models on Apache Spark."""

__version__ = "0.1.0"

"""Distributed preparation, training and scoring of next-day hourly meter-load forecasts on Spark."""

__version__ = "0.3.0"

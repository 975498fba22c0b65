"""Cleaning, exploration and forecasting of building energy use on Apache Spark."""

__version__ = "0.1.0"

"""Incremental loading and analysis of motor-racing results on Apache Spark."""

__version__ = "0.1.0"

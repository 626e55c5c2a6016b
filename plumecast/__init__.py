"""Air-quality data preparation, forecasting and monitoring on Apache Spark."""

__version__ = "0.1.0"

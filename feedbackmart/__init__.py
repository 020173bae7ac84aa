"""Customer-feedback warehouse, reports and sentiment model on PySpark."""

__version__ = "0.1.0"

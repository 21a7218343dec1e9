"""Fault-tolerant PySpark streaming jobs for invoice, text, message and sensor feeds."""

__version__ = "0.1.0"

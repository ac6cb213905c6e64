"""A real-time warehouse for an online shop, built on DataFrames and Structured Streaming."""

__version__ = "0.1.0"

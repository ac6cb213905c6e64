"""Restartable streaming jobs. Each takes streaming DataFrames and returns a running query."""

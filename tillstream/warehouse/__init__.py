"""Transformations from raw logs and database changes to facts, dimensions and wide tables."""

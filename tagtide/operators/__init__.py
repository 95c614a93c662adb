"""Reusable transformations for points DataFrames."""

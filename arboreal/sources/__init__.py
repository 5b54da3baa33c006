"""Readers of the raw inputs, loaders of the star tables, and where results are stored."""

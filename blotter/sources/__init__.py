"""Readers for input tables and downloads, and writers for results, models and run records."""

"""Profiling, cleaning and validation of the export tables and landed files."""

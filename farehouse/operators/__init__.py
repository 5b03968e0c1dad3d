"""Data models and their quality checks, implemented as DataFrame transformations."""

"""Readers for landed files and raw tables, and writers for materialized tables."""

"""Reports on demand, revenue, weather and data quality, returned as DataFrames.

Unpartitioned windows are only used on data aggregated by month, day or zone, where the row count
does not grow with trip volume.
"""

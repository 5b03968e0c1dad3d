"""ML models for trip durations, tips, demand, weather effects, zone clusters and outliers."""

"""Jobs for loading files, building and validating models, and maintaining the warehouse."""

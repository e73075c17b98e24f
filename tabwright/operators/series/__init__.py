"""Operators for DataFrames containing multiple time series. A series never has to fit in a single task."""

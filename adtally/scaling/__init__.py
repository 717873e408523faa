"""Joins, windows and quantiles that keep partitions balanced under key skew."""

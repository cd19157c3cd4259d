"""Geospatial analyses based on great-circle distances between places."""

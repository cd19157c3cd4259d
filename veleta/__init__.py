"""Veleta: an hourly weather data lake on PySpark.

Stage one (`extract`) loads forecast and geocoding responses into the raw layer of a `Lake`. Stage
two (`process`) rebuilds the processed hourly table and the daily summary from that layer.
"""

from veleta.sources.lake import Lake

__all__ = ["Lake"]

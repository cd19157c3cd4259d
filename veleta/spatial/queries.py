"""Predefined spatial queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from veleta.sources.inputs import read_hours, read_locations, read_metadata

"""Batch jobs that load, rebuild, update and maintain a data lake."""

"""Weather reports from measured values: summaries, episodes, time series and distributions."""

"""Models fitted to the readings: regression, clustering, forecasting and similarity search."""

"""Models trained on bars: forecasts, sector labels, market regimes and anomaly scores."""

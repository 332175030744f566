"""Store and item demand: history, features, analysis and forecasts."""

"""Vehicle delivery jobs: raw export ingestion and cleaning, regressor tuning and short-term forecasting."""

"""Stock prices, tweets about stocks, and market forecasting models."""

"""Models fitted to the sales fact table: trends, forecasts, recommendations, segments and daily anomalies."""

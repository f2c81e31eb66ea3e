"""Approximate and predictive analytics: demand sketches, trends, forecasts and risk scores."""

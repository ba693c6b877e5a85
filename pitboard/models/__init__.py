"""Ratings, forecasts and other models fitted to race entries."""

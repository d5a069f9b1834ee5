"""Forecasting and classification."""

"""Estimation, forecasting and clustering models."""

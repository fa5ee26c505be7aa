"""Forecast model training with MLlib, model evaluation, and the champion registry."""

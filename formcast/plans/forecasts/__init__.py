"""Forecasts of matchups, seasons and brackets."""

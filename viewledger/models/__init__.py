"""Estimation, model fitting and forecasting built on the daily tables."""

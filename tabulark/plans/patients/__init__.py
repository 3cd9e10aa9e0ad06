"""Diabetes screening jobs: global and per-patient feature importance for predicting the outcome."""

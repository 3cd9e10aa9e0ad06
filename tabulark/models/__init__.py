"""Distributed model training, scoring and explanation. Row-level data stays on the executors."""

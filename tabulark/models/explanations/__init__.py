"""Per-row explanations of model predictions."""

"""Column expressions and small Arrow helpers shared by executor-side code."""

"""Card transaction jobs: data quality, amounts, fraud rates and repeated charges."""

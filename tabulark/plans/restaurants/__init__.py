"""Restaurant review jobs: ingestion, scores, recommenders, demographic clustering and rating models."""

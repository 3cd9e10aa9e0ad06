"""Census tract jobs: train and tune models of the drunk driving percentage, and apply them to state-level data."""

"""Image jobs: decoding, classifier training, scoring and explanation, and training log analysis."""

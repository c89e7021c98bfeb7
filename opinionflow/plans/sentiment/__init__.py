"""Training, comparing, tuning and explaining the review sentiment classifier."""

"""Reports on logged training and tuning runs."""

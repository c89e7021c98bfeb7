"""Loading, preprocessing, splitting, cleaning and profiling shop reviews."""

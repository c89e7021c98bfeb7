"""Standalone analyses: housing surveys, matrix pairs and team rosters."""

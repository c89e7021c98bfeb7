"""Latency, rate and alert metrics for the summary service."""

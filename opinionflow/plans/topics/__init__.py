"""The topic summary service: sources, caches, summaries, history and follow-up chat."""

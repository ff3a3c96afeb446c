"""Structured Streaming consumers that keep warehouse tables up to date."""

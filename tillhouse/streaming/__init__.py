"""Structured Streaming jobs that update warehouse tables as responses arrive."""

"""Streaming jobs, run until all available input is processed."""

"""End-to-end jobs and their log updates."""

"""Models fitted on historical picks."""

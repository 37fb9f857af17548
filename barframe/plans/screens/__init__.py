"""Momentum tiers, signals and the shortlist."""

"""Tier transitions derived from the tier log."""

"""The customer dimension and its history."""

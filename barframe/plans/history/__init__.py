"""Loading, merging and auditing the price history."""

"""Historical performance of picks and signals."""

"""Holdings valuation and P&L."""

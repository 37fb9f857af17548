"""The briefing on shortlisted tickers."""

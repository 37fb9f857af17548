"""Technical indicators for every bar."""

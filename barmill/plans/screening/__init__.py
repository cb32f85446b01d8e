"""Signal and breakout screens for the latest day and the full history."""

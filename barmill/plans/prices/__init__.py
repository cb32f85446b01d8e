"""Adjusted prices, indicators and candle patterns."""

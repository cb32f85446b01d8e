"""Cleaning the sources and loading the bar store."""

"""Orders, fills, exits and daily trading jobs."""

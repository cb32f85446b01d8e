"""DataFrame-to-DataFrame transformations. They don't handle storage paths or publish output."""

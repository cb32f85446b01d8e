"""Historical analysis and machine learning models."""

"""Batch jobs that apply operators to a warehouse and publish the results. All are safe to rerun."""

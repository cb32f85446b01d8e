"""Structured Streaming jobs that monitor input directories and update warehouse tables.

Each job returns its running query. By default it processes all available files and stops, which
suits scheduled runs. Given a trigger `interval` such as "1 minute", it keeps running.
"""

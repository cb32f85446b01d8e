"""Test suite for barmill."""

"""Scans and sinks: stored tables and landed API responses."""

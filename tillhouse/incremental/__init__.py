"""Incremental table maintenance and load history queries."""

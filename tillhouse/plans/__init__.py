"""Scheduler-agnostic batch jobs that load, build and validate a warehouse."""

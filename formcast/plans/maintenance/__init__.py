"""Maintenance and updates of stored tables."""

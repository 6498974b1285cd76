"""Reusable DataFrame steps of the roster jobs."""

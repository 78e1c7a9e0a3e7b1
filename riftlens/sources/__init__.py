"""Readers of stored tables, landed API responses and live API calls."""

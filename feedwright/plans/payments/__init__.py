"""Payments that arrive as dictionaries with varying keys."""

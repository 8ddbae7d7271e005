"""Nested user profile exports."""

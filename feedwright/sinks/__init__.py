"""Sinks that append to catalog tables or rewrite them without deleting any files."""

"""Parsing, schema evolution and reporting for JSON event documents."""

"""Sources for text files, JSON with an unknown schema, Python records, stored tables and streams."""

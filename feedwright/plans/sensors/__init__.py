"""Clean temperature readings with batch and grouped map functions."""

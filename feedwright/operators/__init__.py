"""General-purpose DataFrame transformations driven by schemas and rules."""

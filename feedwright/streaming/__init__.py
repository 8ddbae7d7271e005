"""Ingestion jobs implemented as Structured Streaming queries that resume from checkpoints."""

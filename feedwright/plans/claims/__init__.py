"""Ingestion, table maintenance and reporting for pipe-delimited insurance claims."""

"""Decoding, offset auditing and reporting for binary messages from a broker topic."""

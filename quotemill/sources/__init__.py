"""Readers and parsers that map vendor feeds and tick topic messages to the warehouse schemas."""

"""Readers for landed tables and parsers for landed payloads."""

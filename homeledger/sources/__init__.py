"""Readers for landed tables, and writers for output tables and intermediate results."""

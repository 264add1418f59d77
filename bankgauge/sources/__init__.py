"""Readers for input tables and CSV feeds, and storage for results."""

"""Shared column expressions for arithmetic, rating scales and formatting."""

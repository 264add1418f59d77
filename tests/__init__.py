"""Tests for the bankgauge library."""

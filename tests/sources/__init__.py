"""Tests for meterlink.sources."""

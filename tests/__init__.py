"""Tests for the meterlink library."""

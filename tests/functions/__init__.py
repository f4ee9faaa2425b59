"""Tests for meterlink.functions."""

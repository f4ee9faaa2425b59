"""Tests for meterlink.streaming."""

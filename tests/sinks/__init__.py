"""Tests for meterlink.sinks."""

"""Tests for meterlink.operators."""

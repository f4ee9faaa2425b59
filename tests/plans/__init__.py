"""Tests for meterlink.plans."""

"""Tests that compare every query with an independent reference implementation."""

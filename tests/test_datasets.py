"""Tests for dataset definition validation."""

import pytest

from meterlink.datasets import Dataset


@pytest.mark.parametrize(
    "fields", [{}, {"RUN_ID": ["Run"]}, {"a.b": ["Tag"]}, {"key": []}, {"key": "Tag"}]
)
def test_rejects_invalid_field_mappings(fields):
    with pytest.raises(ValueError):
        Dataset("items", "Items_", "items", fields)

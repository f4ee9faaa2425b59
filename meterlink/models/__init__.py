"""Models trained on registry data and manual corrections."""

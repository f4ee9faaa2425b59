"""Shared test utilities: synthetic inputs, reference implementations of the jobs, and assertions."""

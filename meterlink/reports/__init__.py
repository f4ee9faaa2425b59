"""Read-only reports on loads, the registry and customer matching."""

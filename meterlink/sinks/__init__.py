"""Table sinks: the warehouse, the run ledger and the quarantine table."""

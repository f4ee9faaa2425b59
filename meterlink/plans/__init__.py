"""Multi-step pipelines that ingest exports and keep the warehouse tables up to date."""

"""Multi-step jobs that load, build and maintain warehouse tables."""

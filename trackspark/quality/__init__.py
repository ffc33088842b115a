"""Data quality checks for the source feeds and warehouse tables."""

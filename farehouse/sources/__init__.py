"""Data sources and sinks: monthly files, CSV, SQL databases and warehouse tables."""

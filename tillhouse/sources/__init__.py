"""Data sources and sinks: input files, a relational database and warehouse tables."""

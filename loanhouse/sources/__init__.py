"""Data sources and sinks: source systems, landing files and the warehouse."""

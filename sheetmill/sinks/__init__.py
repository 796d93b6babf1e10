"""Data sinks: partitioned tables, the bronze and silver stores, and CSV exports."""

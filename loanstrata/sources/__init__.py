"""I/O for raw tables, CSV files, persisted job state and scratch space."""

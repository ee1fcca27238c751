"""Readers and writers for the register, CSV files, databases and tables persisted by jobs."""

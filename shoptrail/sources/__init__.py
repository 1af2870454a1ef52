"""Readers and writers: input tables, CSV exports, log files, published results and persisted state."""

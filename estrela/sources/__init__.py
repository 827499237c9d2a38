"""Readers and writers: typed extracts, Latin-1 CSV, CSV export and run-based publishing."""

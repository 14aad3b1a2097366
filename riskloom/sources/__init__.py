"""Readers and writers for input files, output tables, saved models, the registry and the run log."""

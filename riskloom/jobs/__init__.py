"""Batch jobs. Each takes input and output paths, writes its tables and returns the main one."""

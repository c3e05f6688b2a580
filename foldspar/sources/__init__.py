"""Readers and writers for tables, CSV files, submissions, logs and folders."""

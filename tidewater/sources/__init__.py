"""Readers and writers: data folders, CSV files, JDBC tables and stored tables."""

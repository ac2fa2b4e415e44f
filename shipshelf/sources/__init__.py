"""Readers and writers for input tables, raw files, databases, and the tables that the jobs maintain."""

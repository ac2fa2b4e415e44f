"""Distributed traces of preview requests. Each row holds one trace, with its spans and processes as arrays."""

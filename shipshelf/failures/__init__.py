"""Failure reports: evidence capture, diagnosis, diagnosis validation and linking."""

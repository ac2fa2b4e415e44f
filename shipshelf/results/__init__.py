"""Test result processing: test job logs, test run records and contract test reports."""

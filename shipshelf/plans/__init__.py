"""Test plans: suite selection, plan validation, and the savings and risks of skipping suites."""

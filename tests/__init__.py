"""Tests for the shipshelf library."""

"""Audit log analytics for the controller that deploys and tests preview environments."""

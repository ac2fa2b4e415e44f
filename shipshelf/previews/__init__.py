"""Preview environments: admission control, lifecycle and aggregate resource usage."""

"""Models fitted to the request logs."""

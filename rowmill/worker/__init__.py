"""Task queue processing and records of each task's outcome."""

"""Customer analytics: value segments from revenue, and commercial segments from purchases."""

"""Standard reports: metrics with a fixed grain and sort order. Each report takes a `Star`."""

"""Column expressions. They trigger no jobs, so they work on batches and streams alike."""

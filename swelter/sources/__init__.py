"""Data sources: stored tables, the weather service and the sharded record stream."""

"""Streaming query execution, monitoring, output tables and checkpointed state."""

"""Deployable jobs. Each reads a source, applies operators and writes to a sink, using its configured paths."""

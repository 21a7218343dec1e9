"""Readers for file sources and message topics, all with explicit schemas."""

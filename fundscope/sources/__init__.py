"""Readers with declared schemas, stages, and sinks."""

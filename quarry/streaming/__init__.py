"""Structured Streaming sources, stateful aggregates and sinks."""

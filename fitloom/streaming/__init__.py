"""Structured Streaming sources and sinks, and incrementally updated models and tables."""

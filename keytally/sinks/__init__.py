"""Idempotent table sinks."""

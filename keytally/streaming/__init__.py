"""Streaming transformations and utilities for running them with restart policies."""

"""Audits of checkpointed state from streaming jobs."""

"""End-to-end jobs. Each takes an input, an output directory and settings, and writes tables."""

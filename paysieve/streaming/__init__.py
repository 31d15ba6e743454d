"""Continuous jobs over a folder of arriving raw payment files (Structured Streaming)."""

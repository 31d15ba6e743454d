"""Readers and writers for payment feeds and reference tables."""

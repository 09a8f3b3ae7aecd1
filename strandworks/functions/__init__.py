"""Reusable column expressions (sequences, SAM fields)."""

"""Operators that prepare web pages, documents and conversations for training language models."""

"""Operators that prepare web text and documents for training language models."""

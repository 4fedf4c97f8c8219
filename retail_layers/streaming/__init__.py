"""Structured Streaming loads of the receipt landing folder."""

"""Readers, writers and generators of kiln's tables."""

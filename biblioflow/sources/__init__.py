"""Readers and writers of the bibliography tables."""

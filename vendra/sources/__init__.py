"""Readers and writers for the raw shop tables."""

"""Readers, declared schemas and table writers."""

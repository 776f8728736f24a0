"""Readers, writers and directory layouts for stored data."""

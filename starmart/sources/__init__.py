"""Readers, writers and fixed schemas for the raw exports and the stored warehouse."""

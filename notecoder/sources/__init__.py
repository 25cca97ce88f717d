"""Readers and writers for the source tables and job outputs."""

"""Readers and writers for the study's tables and file formats."""

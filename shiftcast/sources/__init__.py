"""Readers for landed tables and writers for every job output."""

"""Readers for input tables, location lists, work messages and landed files."""

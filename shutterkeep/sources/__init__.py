"""Readers, parsers and writers for the jobs' input and output formats."""

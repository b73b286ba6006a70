"""Tests for readers and writers. All corrupted text in these tests is synthetic."""

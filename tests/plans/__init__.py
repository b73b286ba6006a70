"""Test job outputs, recovery after interruption, and behavior on rerun."""

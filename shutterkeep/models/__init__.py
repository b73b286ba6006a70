"""Lightweight models, trained and applied with Spark MLlib."""

"""Harvest, mirror and archive openly licensed photos with PySpark."""

__version__ = "0.1.0"

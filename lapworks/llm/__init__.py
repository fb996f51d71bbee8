"""Prepare a text corpus for training: filtering, deduplication, scans, mixing and packing.

Nothing else in the library imports this package, so it can be left out of an installation.
"""

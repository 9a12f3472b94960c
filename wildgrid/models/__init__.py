"""Boosted-tree habitat models: fitting, validation and explanation."""

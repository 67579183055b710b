"""Skew-resistant DataFrame transformations that distribute hot keys across many tasks."""

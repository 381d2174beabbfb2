"""Transformations for orders with per-part prices."""

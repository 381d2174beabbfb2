"""Counting and filtering of characters and words over a corpus."""

"""Prepare text corpora for language-model training: filtering, deduplication, mixing, packing and archiving.

This subpackage depends on the library's shared helpers. Nothing else in the library depends on it.
"""

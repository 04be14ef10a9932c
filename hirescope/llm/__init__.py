"""Preparation of text corpora for language-model training, one operator a module."""

"""Operators that prepare text corpora for training language models: mixing, de-duplication, filtering, extraction."""

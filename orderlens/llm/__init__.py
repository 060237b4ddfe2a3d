"""Preparing text corpora for training language models: filtering, deduplicating, scoring, encoding."""

"""Incremental jobs with Structured Streaming: landing files and keeping gold current."""

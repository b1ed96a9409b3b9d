"""Readers and writers: stored tables, raw performance files, model tables."""

"""Batch jobs that process source files through the raw, curated and business layers."""

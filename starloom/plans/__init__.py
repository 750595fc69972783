"""Batch jobs that combine operators with validation and output."""

"""Vectorised kernels for the size-bounded blocks of text processed by Spark tasks."""

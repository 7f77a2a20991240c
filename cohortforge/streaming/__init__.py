"""Structured Streaming versions of the cleaning, scoring and monitoring jobs, reusing the batch operators."""

"""Outcome models: distributed training, persistence, scoring and explanation."""

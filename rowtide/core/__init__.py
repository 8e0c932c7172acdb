"""Core utilities: atomic folder writes, scratch tables, and skew-tolerant joins and window functions."""

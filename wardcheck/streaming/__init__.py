"""Structured Streaming versions of the visit merge and the average-time mart."""

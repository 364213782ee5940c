"""Structured Streaming versions of the demand aggregates, alerts and order landing."""

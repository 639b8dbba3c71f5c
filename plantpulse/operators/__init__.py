"""Distributed operators over readings, messages and aggregates."""

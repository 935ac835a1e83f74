"""Atomic, idempotent output writers."""

"""Reusable DataFrame operators: keys, null-safe lookups, grain counts and guards."""

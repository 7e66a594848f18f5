"""Reusable DataFrame operators: ranking, lookups, numbering and guards."""

"""Reusable DataFrame operators beneath the reports."""

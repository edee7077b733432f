"""Sinks: named CSV reports."""

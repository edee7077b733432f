"""Reusable DataFrame operators: typing and cleaning, rollups and rankings."""

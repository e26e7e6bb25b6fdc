"""Reusable DataFrame -> DataFrame operators; keys and columns are arguments."""

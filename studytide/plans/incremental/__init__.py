"""Incrementally maintained tables that handle late-arriving and duplicate activity."""

"""Readers, writers and the state folder that jobs write new table states to."""

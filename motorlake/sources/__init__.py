"""Readers for landed files and stored tables, and table writers that let an interrupted job resume."""

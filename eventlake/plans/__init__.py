"""Whole jobs over named tables: each function takes a session and the folder holding the tables."""

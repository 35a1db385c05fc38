"""Readers for record tables and streams, record batches and the lake."""

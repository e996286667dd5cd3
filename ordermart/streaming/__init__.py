"""Structured Streaming forms of the weekly table and the snapshot loader."""

"""Relational operators: models, checks, profiles and reports."""

"""Reusable relational operators shared by the analyses."""

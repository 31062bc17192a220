"""Reusable relational building blocks: de-duplication, numbering, checks,
sketches and models."""

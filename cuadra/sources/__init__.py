"""Declared schemas, readers, raw loads, the output warehouse and table
lifecycle."""

"""Readers, report writers and persistent tables."""

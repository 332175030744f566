"""Prepare web text for LLM training: archive ingestion, filtering, deduplication, decontamination and source mixing.

Nothing else in the library depends on this package.
"""

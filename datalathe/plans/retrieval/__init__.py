"""Question answering over a passage corpus."""

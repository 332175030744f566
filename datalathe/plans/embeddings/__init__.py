"""Embedding jobs: covariance spectrum, low-rank approximation and nearest-neighbour search."""

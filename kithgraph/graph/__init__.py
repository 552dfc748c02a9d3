"""Whole-graph algorithms. Most iterate until convergence."""

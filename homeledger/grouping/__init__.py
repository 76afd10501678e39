"""Duplicate groups as a graph: merging overlaps, proposing new groups and resolving conflicts."""

"""Approximate nearest neighbour search by inner product, using cross-polytope LSH."""

from policymart.llm.neighbours.search import exact_neighbours, nearest_neighbours

__all__ = ["exact_neighbours", "nearest_neighbours"]

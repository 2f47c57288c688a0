"""Operators Spark has no single built-in for.

``ranking`` gives tie-aware dense ranks without single-task windows,
``similarity`` computes exact cosine similarity as blocked matrix products,
and ``graph`` finds connected components of a bipartite graph.
"""

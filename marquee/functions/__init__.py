"""Column expressions and record parsers for raw ``::`` lines.

``text`` holds the generic expressions (literal split, strict integer text,
half-up rounding, the fail-the-job predicate); ``records`` builds the typed
rating, movie and user tables from them and classifies incoming lines.
"""

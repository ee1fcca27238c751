"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and tokenisation.

Nothing else in Tidemark imports this package.
"""

from tidemark.operators import prefilter

__all__ = ["prefilter"]

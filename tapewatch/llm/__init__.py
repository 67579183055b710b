"""Text preprocessing for LLM training: filtering, deduplication, formatting and mixing.

The rest of the library doesn't depend on this package. Each operator reads only the columns it
explicitly references, so extra columns never affect the result, regardless of their names.
"""

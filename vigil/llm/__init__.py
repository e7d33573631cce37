"""Preparation of training corpora: mixing, deduplication, quality, tokens,
packing, page text and vector search.

Nothing else in the package imports this one, so it can be left out of an
installation."""

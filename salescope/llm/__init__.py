"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.

- ``language_id``: language identification from hashed subwords, with calibrated rejection.
- ``lm_scoring``: document likelihood scoring with a subword lattice model.
- ``exact_dedup``: exact deduplication, prefiltered with a Bloom filter.
- ``simhash``: near-duplicate detection using a Gray-order index.
- ``substring_dedup``: deduplication of repeated word windows, prefiltered with a count-min sketch.
- ``suffix_dedup``: detection of byte spans copied from earlier documents, using suffix arrays.
- ``fingerprints``: sketches that identify which paragraphs differ between two versions.
- ``bpe``: BPE token encoding and decoding.
- ``packing``: packing of tokens into fixed-capacity sequences.
- ``sharding``: sharding into size-limited files.

Unless documented otherwise, null texts are treated as empty, a null ``doc_id`` sorts last,
duplicate rows count separately, and empty input produces empty output. Texts are never truncated.
A column added by an operator replaces any input column with the same name.
"""

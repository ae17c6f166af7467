"""Operators that turn a raw text corpus into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``; null text is treated as empty. Texts are never
truncated. Operators read only their documented columns, so other columns can have any name, and empty input produces
empty output. For results keyed by id, :func:`reelgauge.llm.corpus.deduplicate_by_id` defines how null and duplicate
ids are handled.
"""

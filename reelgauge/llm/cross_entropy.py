"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two word n-gram models are trained: a target model on the target documents and a background model on all documents. They
are configured identically, so that a difference in loss reflects the text rather than the models:

- They share one vocabulary: the words that occur at least ``min_count`` times in the target, an end-of-document token,
  and an unknown token for all other words.
- They use the same order and smoothing. Unigrams use add-one smoothing, and a higher-order n-gram has the probability
  ``(count + prior * lower_order) / (context count + prior)``, where ``lower_order`` uses one less word of context.
- Background counts are scaled to the target's size, which has the effect of downsampling without dropping any text.

Scoring is leave-one-out: a document's own counts are subtracted from both models, so target documents get no advantage.
Neither model is ever collected, pruned or broadcast; see :mod:`reelgauge.llm.counting`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from reelgauge.llm.corpus import select_document_texts, readable_text
from reelgauge.llm.counting import BLOCK_BYTES, DocumentBlocks, CountLookup
from reelgauge.llm.words import extend, hash_words

# Two special tokens, and the reserved keys for the total token count and the vocabulary size.
_END, _UNKNOWN, _ALL_TOKENS, _VOCABULARY = mix64(np.arange(4))

_SCORE_SCHEMA = "doc_id long, in_target boolean, n_tokens long, n_unknown long, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    *,
    order: int = 2,
    min_count: int = 2,
    prior: float = 100.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document by its target loss minus its background loss; lower means more similar to the target.

    ``target`` lists the ``doc_id`` of the in-domain documents. To use another corpus as the target, add it to ``docs``
    with non-overlapping ids. Returns ``doc_id``, ``in_target``, ``n_tokens`` (including the end token), ``n_unknown``,
    ``target_loss`` and ``background_loss`` in bits per token, and their difference as ``score``.

    A null or empty text consists of only the end token. Without target documents, both models are uniform and every
    score is zero. In both inputs, rows with a null id are dropped and ids are deduplicated. Other columns are ignored,
    and empty input returns an empty result.
    """
    if order < 1 or min_count < 1 or not prior > 0:
        raise ValueError(
            "order and min_count must be at least 1, and the prior above zero"
        )
    # Union the target ids as null-text marker rows. They land in their document's block, which avoids joining the texts.
    target_ids = target.select(F.col("doc_id").cast("long")).dropna().distinct()
    rows = select_document_texts(docs, readable_text).unionByName(
        target_ids, allowMissingColumns=True
    )
    models = _NgramModels(order, min_count, prior)
    blocks = DocumentBlocks.of(rows, block_bytes // max(order - 1, 1))
    scores = (
        blocks.counting(models.word_keys, 4)
        .counting(models.ngram_keys)
        .map(models.score, _SCORE_SCHEMA)
    )
    return scores.withColumn("score", F.col("target_loss") - F.col("background_loss"))


class _BlockTokens:
    """The concatenated tokens of a block's documents. ``weights`` holds each token's 0/1 (target, background) weights."""

    def __init__(self, block: pa.Table) -> None:
        docs = block.filter(pc.is_valid(block["text"]))
        target_markers = block.filter(pc.is_null(block["text"]))
        words, word_counts = hash_words(docs["text"])
        self.ids = docs["doc_id"].to_numpy()
        self.in_target = np.isin(self.ids, target_markers["doc_id"].to_numpy())
        self.lengths = word_counts + 1
        self.words = np.insert(words, word_counts.cumsum(), _END)
        self.document = np.repeat(np.arange(len(docs)), self.lengths)
        self.weights = np.ones((len(self.words), 2), np.int32)
        self.weights[:, 0] = self.in_target[self.document]

    def own_counts(self, keys: np.ndarray, positions: np.ndarray | slice) -> np.ndarray:
        """Return, for the key at each position, its own document's contribution to the target and background counts."""
        doc_scoped_keys = (
            keys + self.document[positions].astype(np.uint64) * GOLDEN_GAMMA
        )
        order = np.argsort(doc_scoped_keys)
        _, run_lengths = find_runs(doc_scoped_keys[order])
        counts = np.empty(len(keys), np.int32)
        counts[order] = np.repeat(run_lengths, run_lengths)
        return counts[:, None] * self.weights[positions]


@dataclass(frozen=True)
class _NgramModels:
    """The three passes over a block: count words, count n-grams over the vocabulary, and score documents."""

    order: int
    min_count: int
    prior: float

    def word_keys(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = _BlockTokens(block)
        return tokens.words, tokens.weights

    def ngram_keys(
        self, block: pa.Table, word_lookup: CountLookup
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens = _BlockTokens(block)
        totals = word_lookup(tokens.words)
        terms = self._in_vocabulary(tokens, totals)
        is_known = terms != _UNKNOWN
        n_new_terms = len(find_runs(np.sort(terms[is_known & (totals[:, -1] == 1)]))[0])
        summary = np.array(
            [
                tokens.weights[~is_known].sum(axis=0),
                tokens.weights.sum(axis=0),
                [n_new_terms] * 2,
            ]
        )
        ngrams = self._ngrams(tokens, terms)
        weights = [
            summary.astype(np.int32),
            *[tokens.weights.take(positions, axis=0) for positions, _ in ngrams],
        ]
        return self._second_pass_keys(ngrams), np.concatenate(weights)

    def score(
        self, block: pa.Table, word_lookup: CountLookup, ngram_lookup: CountLookup
    ) -> pa.Table:
        tokens = _BlockTokens(block)
        counts = word_lookup(tokens.words)[:, :2]
        terms = self._in_vocabulary(tokens, counts)
        ngrams = self._ngrams(tokens, terms)
        split_indices = np.cumsum([3, *[len(positions) for positions, _ in ngrams]])[
            :-1
        ]
        summary, *ngram_counts = np.split(
            ngram_lookup(self._second_pass_keys(ngrams))[:, :2], split_indices
        )
        unknown_counts, total_tokens, vocab_size = summary
        counts[terms == _UNKNOWN] = unknown_counts

        # Per document: the leave-one-out token count of each model, and the factors that scale them to the target's size.
        model_sizes = total_tokens - np.column_stack(
            [tokens.lengths * tokens.in_target, tokens.lengths]
        )
        scale = np.repeat(
            model_sizes[:, :1] / np.maximum(model_sizes, 1), tokens.lengths, axis=0
        )
        counts = (counts - tokens.own_counts(terms, slice(None))) * scale
        probs = (counts + 1) / np.repeat(
            model_sizes[:, :1] + vocab_size[0] + 1, tokens.lengths, axis=0
        )
        for (positions, keys), totals in zip(ngrams, ngram_counts, strict=True):
            scaled_counts = (totals - tokens.own_counts(keys, positions)) * scale.take(
                positions, axis=0
            )
            for model in range(2):
                context_counts = counts[positions - 1, model]
                lower_order = probs[positions, model]
                probs[positions, model] = (
                    scaled_counts[:, model] + self.prior * lower_order
                ) / (context_counts + self.prior)
                counts[positions, model] = scaled_counts[:, model]

        doc_starts = lengths_to_offsets(tokens.lengths)[:-1]
        losses = -np.add.reduceat(np.log2(probs), doc_starts) / tokens.lengths[:, None]
        return pa.table(
            {
                "doc_id": tokens.ids,
                "in_target": tokens.in_target,
                "n_tokens": tokens.lengths,
                "n_unknown": np.add.reduceat(
                    terms == _UNKNOWN, doc_starts, dtype=np.int64
                ),
                "target_loss": losses[:, 0],
                "background_loss": losses[:, 1],
            }
        )

    def _in_vocabulary(
        self, tokens: _BlockTokens, word_totals: np.ndarray
    ) -> np.ndarray:
        return np.where(
            (word_totals[:, 0] >= self.min_count) | (tokens.words == _END),
            tokens.words,
            _UNKNOWN,
        )

    def _ngrams(
        self, tokens: _BlockTokens, terms: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the end positions and keys of the n-grams of each order from 2 up. N-grams never span documents."""
        ngrams = []
        keys = terms
        doc_positions = concat_ranges(0, tokens.lengths)
        for context_length in range(1, self.order):
            keys = extend(np.roll(keys, 1), terms)
            positions = np.flatnonzero(doc_positions >= context_length)
            ngrams.append((positions, keys[positions]))
        return ngrams

    @staticmethod
    def _second_pass_keys(ngrams: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return np.concatenate(
            [[_UNKNOWN, _ALL_TOKENS, _VOCABULARY], *[keys for _, keys in ngrams]]
        )

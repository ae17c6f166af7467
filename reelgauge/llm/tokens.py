"""Tokenization that matches the ``tokenizers`` library, with a path several times faster for supported vocabularies."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# No byte-level token spans the end of a word and the following space, so long texts can safely be split there.
_WORD_END = re.compile(r"\S(?= )")
_SECTION_CHARS = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A parsed tokenizer file. ``ranks`` is set only for a plain byte-level BPE whose ids are in merge order."""

    definition: str
    added_tokens: tuple[str, ...]
    ranks: dict[bytes, int] | None
    largest_id: int


def read_vocabulary(path: str) -> Vocabulary:
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocab = config["model"]["vocab"]
    largest_id = max(
        [
            *added_tokens.values(),
            *(vocab.values() if isinstance(vocab, dict) else [len(vocab) - 1]),
        ]
    )
    return Vocabulary(
        definition, tuple(added_tokens), _build_byte_ranks(config), largest_id
    )


def _build_byte_ranks(config: dict) -> dict[bytes, int] | None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
    ]
    options += [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    if model["type"] != "BPE" or not is_byte_level or any(options):
        return None

    # Byte-level vocabularies map printable bytes to themselves and the rest, in order, to code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if (
        merged_ids != sorted(set(merged_ids))
        or not char_to_byte.keys() <= model["vocab"].keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


class Encoder:
    """Encodes texts without truncating them or adding special tokens. Create one instance per task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer: Tokenizer | None = None
        self._merger = vocabulary.ranks and tiktoken.Encoding(
            "corpus",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        if not self._merger:
            return self._encode_in_general(text)
        return np.concatenate(
            [self._encode_section(section) for section in _split_into_sections(text)]
        )

    def _encode_section(self, text: str) -> np.ndarray:
        """Encode one section with ``tiktoken``, falling back to ``tokenizers`` where necessary.

        The fast path does not handle added tokens, and a very long run of one character class overflows its stack.
        """
        if len(text) > 2 * _SECTION_CHARS or any(
            token in text for token in self._vocabulary.added_tokens
        ):
            return self._encode_in_general(text)
        return self._merger.encode_to_numpy(text, disallowed_special=())

    def _encode_in_general(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._vocabulary.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _split_into_sections(text: str) -> Iterator[str]:
    start = 0
    while word_end := _WORD_END.search(text, start + _SECTION_CHARS):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]

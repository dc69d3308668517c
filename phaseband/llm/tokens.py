"""Encode text as token ids using a ``tokenizers`` JSON file."""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
CHARACTERS_AT_ONCE = 1 << 16
LONG_RUN_THRESHOLD = 1024

# Pre-tokenization pattern that byte-level BPE applies before merging.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_END = re.compile(r"(?<=\w)(?= )|\Z")


class TokenEncoder:
    """Encode text to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The vocabulary is serialized with the tasks, so only the driver needs the file. Standard
    byte-level BPE uses ``tiktoken``, which produces the same ids several times faster. Other
    tokenizers, and chunks with special tokens or very long words, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._ranks = _extract_merge_ranks(config)

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        return cls(file.read_text(encoding="utf-8"))

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as unsigned 32-bit token ids."""
        if self._ranks is None:
            return self._general_ids(text)
        encoded_chunks = [
            (
                self._merger.encode_to_numpy(chunk, disallowed_special=())
                if self._is_ordinary(chunk)
                else self._general_ids(chunk)
            )
            for chunk in _iter_text_chunks(text)
        ]
        return (
            np.concatenate(encoded_chunks) if encoded_chunks else np.empty(0, np.uint32)
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _general_ids(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _is_ordinary(self, text: str) -> bool:
        blocks = (
            text[end - LONG_RUN_THRESHOLD : end]
            for end in range(LONG_RUN_THRESHOLD, len(text), LONG_RUN_THRESHOLD)
        )
        has_long_run = any(" " not in block or block.isspace() for block in blocks)
        return not has_long_run and not any(token in text for token in self._special)


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Split text into chunks between a word and a space, where byte-level BPE never merges."""
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + CHARACTERS_AT_ONCE).start()
        yield text[start:end]
        start = end


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
    if not is_standard_bpe:
        return None
    # The file stores printable, non-space bytes as Latin-1 and maps the rest to U+0100 onwards.
    substitute_chars = map(chr, count(256))
    alphabet = [
        c if c.isprintable() and c != " " else next(substitute_chars)
        for c in map(chr, range(256))
    ]
    to_latin = str.maketrans(dict(zip(alphabet, range(256), strict=True)))
    tokens = [*alphabet, *("".join(pair).replace(" ", "") for pair in model["merges"])]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return dict(
        zip((t.translate(to_latin).encode("latin-1") for t in tokens), ids, strict=True)
    )

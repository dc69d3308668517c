"""Extract terms from texts: lowercase words and their prefixes, such as ``idio*``."""

from collections.abc import Iterable
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phaseband.operators.arrow import run_starts, vector

STEM_LENGTHS = (4, 5, 6, 7)

# Non-ASCII punctuation commonly found at the start or end of a word.
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—·•"
_PUNCTUATION_TO_SPACES = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


def compute_document_frequencies(texts: pa.Array) -> pa.RecordBatch:
    """Return each distinct ``term`` with ``n_texts``, the number of texts that contain it."""
    row_indices, word_ids, word_forms = _tokenize(texts)
    terms = pa.concat_arrays(word_forms).unique().drop_null()
    _, term_ids = _get_distinct_pairs(row_indices, word_ids, word_forms, terms)
    return pa.record_batch(
        {"term": terms, "n_texts": np.bincount(term_ids, minlength=len(terms))}
    )


def find_term_occurrences(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, term index) pairs for the terms found in each text."""
    return _get_distinct_pairs(*_tokenize(texts), terms)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each token's row index and word id, plus word and prefix arrays indexed by word id."""
    lowercased = pc.utf8_lower(texts)
    validity, offsets, content = lowercased.buffers()
    cleaned_content = pa.py_buffer(
        bytes(content or b"").translate(_PUNCTUATION_TO_SPACES)
    )
    buffers = [validity, offsets, cleaned_content]
    normalized = pa.Array.from_buffers(
        lowercased.type, len(lowercased), buffers, offset=lowercased.offset
    )
    tokens = pc.utf8_split_whitespace(normalized)
    encoded = tokens.flatten().dictionary_encode()
    words = pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION)
    lengths = vector(pc.utf8_length(words))
    stems = (
        pc.if_else(
            lengths >= size, pc.utf8_replace_slice(words, size, 1 << 30, "*"), None
        )
        for size in STEM_LENGTHS
    )
    word_forms = [pc.if_else(lengths > 0, words, None), *stems]
    return vector(tokens.value_parent_indices()), vector(encoded.indices), word_forms


def _get_distinct_pairs(
    row_indices: np.ndarray,
    word_ids: np.ndarray,
    word_forms: Iterable[pa.Array],
    terms: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    positions = pc.index_in(pa.concat_arrays(word_forms), terms).fill_null(-1)
    term_ids_by_word = vector(positions).reshape(1 + len(STEM_LENGTHS), -1)
    is_known = (term_ids_by_word >= 0).any(axis=0)[word_ids]
    term_ids = term_ids_by_word[:, word_ids[is_known]]
    pairs = np.sort((row_indices[is_known] << 32 | term_ids)[term_ids >= 0])
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF

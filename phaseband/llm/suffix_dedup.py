"""Remove long duplicate substrings from a corpus using prefix-free parsing.

See ``prefix_free`` for terminology. Equal windows have the same first trigger, so the corpus's
suffix array can be partitioned by trigger string and processed in parallel:

1. Parse the texts. Phrases are shuffled as trigger and context hashes, without their bytes.
2. If a context occurs more than once, all its windows are duplicates; if a trigger occurs only
   once, none are. This resolves nearly every phrase in both highly repetitive and unique text.
3. Where different contexts share a trigger, fetch the bytes for one occurrence of each. Sort and
   combine their dictionary and parse suffixes to resolve the remaining windows.

The result is exact, barring 128-bit hash collisions.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from phaseband.llm.batches import Batches, split_batches_by_size, expand_counts
from phaseband.llm.frames import TEXT_BYTES
from phaseband.llm.prefix_free import PrefixFreeParser
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import vector, rebatch_by_key
from phaseband.operators.sizing import num_shuffle_partitions

BYTES_AT_ONCE = 1 << 20

# Hot triggers (thousands of contexts) are detected by sampling, which affects only partition skew.
SAMPLE_ONE_IN = 64
HOT_SAMPLED_CONTEXTS = 32
MAX_HOT_TRIGGERS = 1 << 20

_DOCUMENT_KEY_COLUMNS = ["document", "variant"]
_PHRASE_SCHEMA = pa.schema(
    {
        "document": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "lead": pa.int16(),
        "n_windows": pa.int16(),
        "trigger": pa.int64(),
        "context": pa.int64(),
    }
)
_CONTEXT_SCHEMA = pa.schema(
    [*list(_PHRASE_SCHEMA)[:4], ("trigger", pa.int64()), ("bytes", pa.binary())]
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes for each input row.

    A UTF-8 byte is removed if it lies in a substring of length ``min_bytes`` that also occurs
    elsewhere in the input, including overlapping matches and matches in the same document. All
    occurrences are removed, so duplicate rows lose their entire text. Substrings never cross
    document boundaries. Texts shorter than ``min_bytes`` are unchanged, and null is treated as
    empty. Ids may be null or duplicated, and texts are never truncated. Spans are maximal, with
    ``start`` and exclusive ``end``, and may split a multi-byte character.
    """
    if not 2 <= min_bytes <= 4096:
        raise ValueError("Repeats must have between 2 and 4096 bytes.")
    parsing = PrefixFreeParser(min_bytes)
    n_partitions = num_shuffle_partitions(documents)
    keyed = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text"
    ).selectExpr(
        "coalesce(doc_id, xxhash64(text)) AS document", "hash(text) AS variant", "*"
    )
    parse = partial(_parse_phrases, parsing, _find_hot_triggers(keyed, parsing))

    # All three consumers reuse this shuffle. Sorting makes task retries deterministic: each
    # attempt reads the same batches and therefore emits the same phrases.
    texts = keyed.repartition(
        n_partitions, *_DOCUMENT_KEY_COLUMNS
    ).sortWithinPartitions(*_DOCUMENT_KEY_COLUMNS)

    def group_by_document(df: DataFrame, output_column: str, *fields: str) -> DataFrame:
        aggregations = {output_column: f"collect_list(struct({', '.join(fields)}))"}
        return summarize(
            df.repartition(n_partitions, *_DOCUMENT_KEY_COLUMNS),
            _DOCUMENT_KEY_COLUMNS,
            **aggregations,
        ).hint("merge")

    shared_phrases = _find_shared_phrases(
        texts.mapInArrow(parse, from_arrow_schema(_PHRASE_SCHEMA)), n_partitions
    )
    phrases = group_by_document(
        shared_phrases, "phrases", "start", "lead", "n_windows", "repeats", "trigger"
    )
    parsed = texts.join(phrases, _DOCUMENT_KEY_COLUMNS, "left")
    matches = (
        parsed.mapInArrow(
            partial(_fetch_contexts, parsing), from_arrow_schema(_CONTEXT_SCHEMA)
        )
        .repartition(n_partitions, "trigger")
        .sortWithinPartitions("trigger")
        .mapInArrow(
            partial(_match_repeated_windows, parsing),
            "document bigint, variant int, start int, end int",
        )
    )
    matched = parsed.join(
        group_by_document(matches, "matches", "start", "end"),
        _DOCUMENT_KEY_COLUMNS,
        "left",
    )
    return matched.mapInArrow(
        partial(_remove_repeated_spans, parsing), from_arrow_schema(_RESULT_SCHEMA)
    )


def _find_hot_triggers(texts: DataFrame, parsing: PrefixFreeParser) -> np.ndarray:
    is_sampled = (
        f"pmod(hash(document), {SAMPLE_ONE_IN}) = 0 OR length(text) > {BYTES_AT_ONCE}"
    )
    parse = partial(_parse_phrases, parsing, np.empty(0, np.int64))
    sample = texts.where(is_sampled).mapInArrow(
        parse, from_arrow_schema(_PHRASE_SCHEMA)
    )
    counts = summarize(sample, by=["trigger"], n_contexts="count(DISTINCT context)")
    hot_triggers = counts.where(f"n_contexts >= {HOT_SAMPLED_CONTEXTS}").orderBy(
        F.desc("n_contexts")
    )
    return np.sort(vector(hot_triggers.limit(MAX_HOT_TRIGGERS).toArrow()["trigger"]))


def _find_shared_phrases(phrases: DataFrame, n_partitions: int) -> DataFrame:
    """Return phrases whose context ``repeats`` or that need sorting (non-null ``trigger``)."""
    window_spec = (
        "OVER (PARTITION BY trigger ORDER BY context, document, variant, start)"
    )
    with_neighbors = phrases.repartition(n_partitions, "trigger").selectExpr(
        "*",
        f"lag(context) {window_spec} AS previous",
        f"lead(context) {window_spec} AS next",
    )
    # A context is represented by its first and last occurrences, where adjacent to another context.
    return with_neighbors.selectExpr(
        "* EXCEPT (trigger, context, previous, next)",
        "context IS NULL OR context <=> previous OR context <=> next AS repeats",
        "if(context <> previous OR context <> next, trigger, NULL) AS trigger",
    ).where("repeats OR trigger IS NOT NULL")


def _parse_phrases(
    parsing: PrefixFreeParser, hot_triggers: np.ndarray, batches: Batches
) -> Batches:
    """Parse texts into phrases. Known duplicates get a null context and a salted trigger.

    Phrases with a hot trigger are exploded into single windows, each keyed by its own hash. This
    distributes them across all tasks and resolves them without suffix sorting.
    """
    hot_index = pd.Index(hot_triggers)
    for batch in split_batches_by_size(batches, "text", BYTES_AT_ONCE):
        for row_indices, offsets, texts in _iter_text_chunks(
            batch["text"].to_pylist(), parsing.window
        ):
            data = b"".join(texts)
            lengths = np.fromiter(map(len, texts), np.int64)
            phrases = parsing.phrases(data, lengths)
            phrases["trigger"] = _hash_substrings(
                data, phrases.start + phrases.lead, parsing.trigger_bytes
            )
            duplicates, phrases = _deduplicate_local_contexts(
                data, phrases, parsing.window
            )
            parts = [duplicates]
            if (is_hot := hot_index.get_indexer(phrases.trigger) >= 0).any():
                phrase_indices, window_offsets = expand_counts(
                    phrases.n_windows[is_hot].to_numpy()
                )
                windows = phrases[is_hot].iloc[phrase_indices].reset_index(drop=True)
                windows = windows.assign(
                    start=windows.start + window_offsets, lead=0, n_windows=1
                )
                windows["trigger"] = _hash_substrings(
                    data, windows.start, parsing.window
                )
                parts += _deduplicate_local_contexts(data, windows, parsing.window)
            combined = pd.concat([*parts, phrases[~is_hot]], ignore_index=True)
            combined["start"] += (offsets - np.cumsum(lengths) + lengths)[combined.text]
            document_keys = {
                name: vector(batch[name])[row_indices[combined.text]]
                for name in _DOCUMENT_KEY_COLUMNS
            }
            yield pa.RecordBatch.from_pandas(
                combined.assign(**document_keys), _PHRASE_SCHEMA, nthreads=1
            )


def _deduplicate_local_contexts(
    data: bytes, phrases: pd.DataFrame, window_size: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the phrases with locally duplicated contexts, and one phrase per distinct context."""
    context_hashes = _hash_substrings(
        data, phrases.start, phrases.n_windows + window_size - 1, seed=1
    )
    phrases = phrases.assign(context=pd.array(context_hashes))
    keys = ["trigger", "context"]
    duplicates = phrases[phrases.duplicated(keys, keep=False)].drop(columns="context")
    return duplicates.assign(
        trigger=duplicates.trigger ^ ~duplicates.start
    ), phrases.drop_duplicates(keys)


def _iter_text_chunks(
    texts: list[bytes], window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Yield row indices, offsets and size-limited chunks for texts at least one window long.

    Long texts are split into overlapping chunks so that each window falls in exactly one chunk.
    """
    n_windows = np.fromiter(map(len, texts), np.int64) - window_size + 1
    for offset in range(0, n_windows.max(), BYTES_AT_ONCE):
        row_indices = np.flatnonzero(n_windows > offset)
        end = offset + BYTES_AT_ONCE + window_size - 1
        yield row_indices, np.full(len(row_indices), offset), [
            texts[row][offset:end] for row in row_indices
        ]


def _hash_substrings(
    data: bytes, starts: pd.Series, lengths: pd.Series | int, seed: int = 0
) -> np.ndarray:
    substrings = map(
        data.__getitem__, map(slice, starts.tolist(), (starts + lengths).tolist())
    )
    return np.fromiter(
        map(xxh3_64_intdigest, substrings, repeat(seed)), np.uint64
    ).view(np.int64)


def _fetch_contexts(parsing: PrefixFreeParser, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", BYTES_AT_ONCE):
        phrases = pa.RecordBatch.from_struct_array(batch["phrases"].flatten())
        row_indices, _ = expand_counts(
            vector(batch["phrases"].value_lengths().fill_null(0))
        )
        has_trigger = vector(phrases["trigger"].is_valid())
        phrases, row_indices, texts = (
            phrases.filter(has_trigger),
            row_indices[has_trigger],
            batch["text"].to_pylist(),
        )
        starts = vector(phrases["start"])
        ends = starts + vector(phrases["n_windows"]) + parsing.window - 1
        spans = zip(row_indices.tolist(), starts.tolist(), ends.tolist(), strict=True)
        contexts = [texts[row][start:end] for row, start, end in spans]
        document_keys = batch.select(_DOCUMENT_KEY_COLUMNS).take(row_indices).columns
        phrase_columns = phrases.select(["start", "lead", "trigger"]).columns
        yield pa.record_batch(
            [*document_keys, *phrase_columns, contexts], _CONTEXT_SCHEMA
        )


def _match_repeated_windows(parsing: PrefixFreeParser, batches: Batches) -> Batches:
    """Yield the union of each context's repeated windows, if any; it is always contiguous."""
    for contexts in rebatch_by_key(batches, "trigger"):
        leads = vector(contexts["lead"]).astype(np.int64)
        is_repeated = parsing.repeated_windows(contexts["bytes"].to_pylist(), leads)
        trigger_offsets = vector(contexts["start"]) + leads
        starts = trigger_offsets - (
            parsing.max_gap - 1 - is_repeated[:, ::-1].argmax(axis=1)
        )
        ends = trigger_offsets - is_repeated.argmax(axis=1) + parsing.window
        spans = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
        document_keys = {name: contexts[name] for name in _DOCUMENT_KEY_COLUMNS}
        yield pa.record_batch(document_keys | spans).filter(is_repeated.any(axis=1))


def _remove_repeated_spans(parsing: PrefixFreeParser, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", BYTES_AT_ONCE):
        texts = batch["text"].to_pylist()
        spans = _merge_spans(batch, parsing.window)
        deduplicated_texts = [
            b"".join(
                text[a[1] : b[0]]
                for a, b in pairwise([(0, 0), *removed_spans, (len(text), 0)])
            )
            for text, removed_spans in zip(texts, spans, strict=True)
        ]
        yield pa.record_batch(
            [batch["doc_id"], list(map(len, texts)), spans, deduplicated_texts],
            _RESULT_SCHEMA,
        )


def _merge_spans(
    batch: pa.RecordBatch, window_size: int
) -> list[list[tuple[int, int]]]:
    """Merge each row's repeated contexts and matches into maximal contiguous spans."""
    phrases = batch["phrases"].flatten()
    matches = batch["matches"].flatten()
    # Pack the row index into the high bits so a single sort and sweep handles all rows.
    phrase_rows, match_rows = (
        expand_counts(vector(batch[name].value_lengths().fill_null(0)))[0] << 32
        for name in ("phrases", "matches")
    )
    is_repeated = vector(phrases.field("repeats"))
    phrase_starts = (phrase_rows + vector(phrases.field("start")))[is_repeated]
    phrase_ends = (
        phrase_starts
        + vector(phrases.field("n_windows"))[is_repeated]
        + window_size
        - 1
    )
    starts = np.sort(
        np.append(phrase_starts, match_rows + vector(matches.field("start")))
    )
    ends = np.sort(np.append(phrase_ends, match_rows + vector(matches.field("end"))))
    is_span_start = starts > np.append(-1, ends)[:-1]
    spans = [[] for _ in range(len(batch))]
    for start, end in zip(
        starts[is_span_start].tolist(),
        ends[np.roll(is_span_start, -1)].tolist(),
        strict=True,
    ):
        row, offset = divmod(start, 1 << 32)
        spans[row].append((offset, offset + end - start))
    return spans

"""Detect secrets and distinguish copied examples from likely live credentials by owner count.

A real credential belongs to a single owner. A value shared by many owners is documentation, a test
fixture or a well-known hash. Values leave the scanning task only as SHA-256 digests.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from phaseband.llm.batches import limit_arrow_batch_size
from phaseband.llm.frames import TEXT, join_lookup
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import vector
from phaseband.workspace import checkpoint_dataframe


class Detector(NamedTuple):
    """A regex whose last capture group is a candidate secret if at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int


# Always reported. Findings with the same start offset are listed in this order.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", 16),
    Detector("hex", r"([0-9a-f]{32,})", 32),
)
# Prone to false positives, so reported only when the corpus-wide verdict is ``live``.
OPAQUE_DETECTOR = Detector("opaque", r"([A-Za-z0-9_+-]{24,})", 24)

MIN_LIVE_ENTROPY = 2.5
MIN_OPAQUE_ENTROPY = 4.0

_CANDIDATE_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "precedence": pa.int32(),
            "kind": pa.string(),
            "end": pa.int32(),
            "digest": pa.binary(),
            "entropy": pa.float64(),
            "match_start": pa.int32(),
        }
    )
)


def scan_secrets(
    documents: DataFrame,
    repository: str,
    owner: str,
    example_owners: int = 3,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan for secrets, returning each input row's ``doc_id`` and ``findings`` sorted by offset.

    ``repository`` and ``owner`` are SQL expressions; nulls count as a single unknown repository or
    owner. Each finding contains its ``kind``, ``start`` and exclusive ``end`` in code points, the
    value's ``digest``, its corpus-wide ``n_repositories`` and ``n_owners``, and a ``verdict``:

    * ``example``: found under at least ``example_owners`` owners;
    * ``shared``: found under multiple owners, but fewer than ``example_owners``;
    * ``live``: found under one owner, in any number of repositories, with high entropy;
    * ``placeholder``: found under one owner, with entropy too low for a credential.

    Spans cover only the value. With ``whole_matches``, an assignment's span starts at its keyword;
    the digest and verdict are still computed from the value alone.

    Texts are scanned in full; null and empty texts have no findings. Duplicate rows and null ids
    are preserved, and duplicates do not increase the owner count.
    """
    scanned = checkpoint_dataframe(
        limit_arrow_batch_size(documents).select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            F.expr(repository).alias("repository"),
            F.expr(owner).alias("owner"),
            F.arrow_udf(_find_candidates, from_arrow_type(_CANDIDATE_LIST_TYPE))(
                F.expr(TEXT)
            ).alias("found"),
        )
    )
    candidates = scanned.selectExpr("row_no", "repository", "owner", "inline(found)")
    if whole_matches:
        candidates = candidates.withColumn("start", F.col("match_start"))
    digest_locations = candidates.select("digest", "owner", "repository").distinct()
    by_owner = summarize(
        digest_locations, by=["digest", "owner"], n_repositories="count(*)"
    )
    digest_counts = summarize(
        by_owner,
        by=["digest"],
        n_repositories="sum(n_repositories)",
        n_owners="count(*)",
    )
    classified = (
        join_lookup(
            candidates,
            digest_counts.where("n_repositories > 1"),
            "digest",
            spread_by="row_no",
        )
        .fillna(1, ["n_repositories", "n_owners"])
        .selectExpr(
            "*",
            f"""CASE WHEN n_owners >= {example_owners} THEN 'example'
                     WHEN n_owners > 1 THEN 'shared'
                     WHEN entropy >= {MIN_LIVE_ENTROPY} THEN 'live'
                     ELSE 'placeholder' END AS verdict""",
        )
        .where(f"kind <> '{OPAQUE_DETECTOR.kind}' OR verdict = 'live'")
    )
    finding_expr = (
        "struct(kind, start, end, digest, n_repositories, n_owners, verdict) AS finding"
    )
    findings = summarize(
        classified,
        by=["row_no"],
        findings=f"sort_array(collect_list(struct(start, precedence, {finding_expr}))).finding",
    )
    return scanned.join(findings.hint("merge"), "row_no", "left").selectExpr(
        "doc_id", "coalesce(findings, array()) AS findings"
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    for precedence, detector in enumerate((*BASE_DETECTORS, OPAQUE_DETECTOR)):
        # Prefilter with Arrow, which rejects non-matching texts many times faster than ``re``.
        for row in np.flatnonzero(
            vector(pc.match_substring_regex(texts, detector.pattern))
        ):
            candidates[row] += list(
                _iter_matches(texts[row].as_py(), precedence, detector, candidates[row])
            )
    return pa.array(candidates, _CANDIDATE_LIST_TYPE)


def _iter_matches(
    text: str, precedence: int, detector: Detector, prior_matches: list
) -> Iterator[tuple]:
    covered = np.zeros(len(text), bool)
    for start, _, _, end, *_ in prior_matches:
        covered[start:end] = True
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value, (start, end) = match[match.lastindex], match.span(match.lastindex)
        if len(value) < detector.min_length:
            continue
        if detector == OPAQUE_DETECTOR and (
            covered[start:end].any() or not _is_opaque_token(value)
        ):
            continue
        digest = hashlib.sha256(value.encode()).digest()
        yield start, precedence, detector.kind, end, digest, _shannon_entropy(
            value
        ), match.start()


def _is_opaque_token(value: str) -> bool:
    has_all_char_classes = all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.islower, str.isupper)
    )
    return has_all_char_classes and _shannon_entropy(value) >= MIN_OPAQUE_ENTROPY


def _shannon_entropy(value: str) -> float:
    """Return the entropy of the value's character distribution, in bits per character."""
    return -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )

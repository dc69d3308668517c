"""Queries that run each corpus operator on a full table in a data folder with production settings.

The results are audit tables, holding sizes and digests instead of the texts, token ids and files.
"""

from pyspark.sql import DataFrame, SparkSession

from phaseband.llm.embedding_dedup import cluster_embeddings
from phaseband.llm.exact_dedup import DigestIndex
from phaseband.llm.frames import TEXT_BYTES, join_lookup
from phaseband.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from phaseband.llm.packing import balance_steps, pack_documents
from phaseband.llm.secret_scan import BASE_DETECTORS, OPAQUE_DETECTOR, scan_secrets
from phaseband.llm.sharding import Shard, Topology, assign_shards, with_shard
from phaseband.llm.simhash import cluster_by_simhash
from phaseband.llm.suffix_dedup import remove_repeats
from phaseband.llm.tokens import TokenEncoder
from phaseband.llm.toxicity import ToxicityModel, fit_toxicity
from phaseband.llm.warc import read_warc, write_warc
from phaseband.sources.tables import read_table, get_table_path
from phaseband.workspace import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT_ID = 1

_IS_HELD_OUT = "coalesce(crc32(cast(string(doc_id) AS binary)) % 5 = 0, false)"


def corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table from a data folder."""
    return read_table(spark, get_table_path(folder, name))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with payload deduplication and return the records read back."""
    archive_folder = scratch_folder(spark, "archives")
    write_warc(
        corpus_table(spark, folder, "pages"), archive_folder, min_revisit_bytes=1000
    )
    return read_warc(spark, archive_folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95 and its resulting cluster."""
    return cluster_embeddings(corpus_table(spark, folder, "embeddings"), threshold=0.95)


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards in two regions and report their shard after adding a ninth."""
    topology = Topology.regular(n_regions=2, racks_per_region=2, shards_per_rack=2)
    document_stats = corpus_table(spark, folder).selectExpr(
        "doc_id",
        f"length({TEXT_BYTES}) + 1L AS size",
        f"crc32({TEXT_BYTES}) AS text_crc32",
        "'key' AS law",
    )
    extended_topology = topology.extended(Shard(8, "region-0", "rack-2"))
    return with_shard(
        assign_shards(document_stats, topology), extended_topology, name="grown_shard"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return plan_weighted_mix(corpus_table(spark, folder)).allotments()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document segment's position in training sequences of at most 2048 tokens."""
    return build_packed_segments(corpus_table(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag the 20% held out from training."""
    documents = corpus_table(spark, folder)
    model = train_toxicity_model(documents, corpus_table(spark, folder, "labels"))
    return model.with_score(documents).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and cluster (Hamming distance <= 3)."""
    clusters = cluster_by_simhash(
        corpus_table(spark, folder), shingle_words=3, max_distance=3
    )
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep."""
    groups = DigestIndex.of(corpus_table(spark, folder)).groups()
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing duplicate substrings of 200 bytes or more."""
    return remove_repeats(corpus_table(spark, folder), min_bytes=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets, treating documents as repositories and sources as owners."""
    scanned = scan_secrets(
        corpus_table(spark, folder),
        repository="doc_id",
        owner="source",
        whole_matches=True,
    )

    def count_findings(condition: str) -> str:
        return f"bigint(size(filter(findings, found -> found.{condition})))"

    def format_spans(findings: str) -> str:
        span = "concat_ws(':', found.kind, found.start, found.end)"
        return f"array_join(transform({findings}, found -> {span}), ',')"

    base_findings = f"filter(findings, found -> found.kind <> '{OPAQUE_DETECTOR.kind}')"
    return scanned.selectExpr(
        "doc_id",
        *(
            count_findings(f"kind = '{detector.kind}'") + f" AS n_{detector.kind}"
            for detector in BASE_DETECTORS
        ),
        f"sha2({format_spans(base_findings)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        count_findings("verdict = 'live'") + " AS n_live",
        count_findings("verdict = 'example'") + " AS n_examples",
    )


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the documents that are not held out.

    Documents marked ``toxic`` in ``labels`` are the positive examples. Clean labels are used only
    to estimate the class prior, and null labels are treated as unlabelled.
    """
    training = documents.select("doc_id", "text").filter(f"NOT {_IS_HELD_OUT}")
    labels = labels.filter(f"doc_id IS NOT NULL AND NOT {_IS_HELD_OUT}")
    (prior,) = labels.selectExpr("coalesce(avg(int(toxic = 1)), 0)").first()
    toxic_labels = labels.filter("toxic = 1").select("doc_id", "toxic").distinct()
    positives = join_lookup(training, toxic_labels, "doc_id", spread_by="text").filter(
        "toxic = 1"
    )
    return fit_toxicity(positives, training, prior)


def plan_weighted_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with the input's word count, using ``SOURCE_WEIGHTS`` and at most three epochs."""
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    )


def build_packed_segments(documents: DataFrame) -> DataFrame:
    """Return one row per packed segment, with its token checksum and training schedule position."""
    sequences = pack_documents(documents, TokenEncoder.from_file(), END_OF_DOCUMENT_ID)
    segment_token_ids = (
        "substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    )
    with_checksums = sequences.selectExpr(
        "* EXCEPT (ids)",
        f"transform(pieces, piece -> crc32({segment_token_ids})) AS checksums",
    )
    segments = balance_steps(with_checksums).selectExpr(
        "*", "posexplode(pieces) AS (number, piece)"
    )
    return segments.selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "checksums[number] AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "tier",
        "step",
        "rank",
    )

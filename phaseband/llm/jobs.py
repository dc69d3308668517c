"""Jobs that read a corpus table, apply one operator and publish its full output."""

from pyspark.sql import DataFrame, SparkSession

from phaseband.llm.embedding_dedup import cluster_embeddings
from phaseband.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from phaseband.llm.mixing import plan_mix
from phaseband.llm.packing import balance_steps, pack_documents
from phaseband.llm.queries import (
    END_OF_DOCUMENT_ID,
    train_toxicity_model,
    plan_weighted_mix,
)
from phaseband.llm.secret_scan import scan_secrets
from phaseband.llm.sharding import Topology, assign_shards
from phaseband.llm.simhash import drop_near_duplicates
from phaseband.llm.suffix_dedup import remove_repeats
from phaseband.llm.tokens import TokenEncoder
from phaseband.llm.warc import read_warc, write_warc
from phaseband.sources.tables import publish, read_table


def archive_pages(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Write pages as WARC archives into a new folder, verify them, and count their records."""
    write_warc(read_table(spark, pages), output)
    return read_warc(spark, output).groupBy("record_type").count()


def unpack_archives(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Publish WARC records as a table, including corrupt records with their ``error``."""
    return publish(read_warc(spark, archives, strict=False), output)


def drop_toxic(
    spark: SparkSession, documents: str, labels: str, output: str
) -> DataFrame:
    """Train and save a toxicity ``model``, then publish the ``documents`` it scores as clean."""
    df = read_table(spark, documents)
    model = train_toxicity_model(df, read_table(spark, labels))
    model.save(spark, f"{output}/model")
    return publish(model.clean_documents(df), f"{output}/documents")


def find_secrets(
    spark: SparkSession,
    documents: str,
    output: str,
    repository: str = "doc_id",
    owner: str = "source",
) -> DataFrame:
    """Publish one row for each secret, with its span and verdict but only a digest of its value."""
    scanned = scan_secrets(read_table(spark, documents), repository, owner)
    return publish(scanned.selectExpr("doc_id", "inline(findings)"), output)


def drop_copies(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Publish one document for each distinct text."""
    return publish(drop_exact_duplicates(read_table(spark, documents)), output)


def update_index(
    spark: SparkSession,
    documents: str,
    output: str,
    index: str | None = None,
    withdrawn: str | None = None,
) -> DataFrame:
    """Add documents to a saved digest index, or create one, and return the duplicate groups.

    Ids in the ``withdrawn`` table are deleted before inserting, so that a text can be replaced.
    The result is saved to a new folder; the existing index is not modified.
    """
    new_documents = read_table(spark, documents)
    if index:
        existing_index = DigestIndex.load(spark, index)
        if withdrawn:
            existing_index = existing_index.delete(read_table(spark, withdrawn))
        existing_index.insert(new_documents).save(output)
    elif withdrawn:
        raise ValueError("Documents can be withdrawn only from a saved index.")
    else:
        DigestIndex.of(new_documents).save(output)
    return DigestIndex.load(spark, output).groups().drop("digest", "document_key")


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Publish one document for each cluster of SimHash near duplicates."""
    df = read_table(spark, documents)
    return publish(drop_near_duplicates(df, shingle_words, max_distance), output)


def group_embeddings(
    spark: SparkSession, embeddings: str, output: str, threshold: float = 0.95
) -> DataFrame:
    """Publish each vector's near-duplicate cluster and whether it is the one to keep."""
    return publish(cluster_embeddings(read_table(spark, embeddings), threshold), output)


def cut_repeats(
    spark: SparkSession, documents: str, output: str, min_bytes: int = 200
) -> DataFrame:
    """Publish each text with duplicate substrings removed; split characters become U+FFFD."""
    deduplicated = remove_repeats(read_table(spark, documents), min_bytes)
    texts = deduplicated.selectExpr(
        "doc_id", "make_valid_utf8(string(kept)) AS text", "spans"
    )
    return publish(texts, output)


def mix_sources(
    spark: SparkSession, documents: str, output: str, weights: dict | None = None
) -> DataFrame:
    """Publish a mix with the input's word count, using source weights such as ``{"web": 5}``."""
    df = read_table(spark, documents)
    plan = plan_mix(df, weights) if weights else plan_weighted_mix(df)
    return publish(plan.mixed_documents(), output)


def pack_for_training(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
    n_ranks: int = 8,
) -> DataFrame:
    """Publish the packed ``sequences`` with their token ids, and their training ``schedule``."""
    packed = pack_documents(
        read_table(spark, documents), TokenEncoder.from_file(tokenizer), end_id
    )
    sequences = publish(packed, f"{output}/sequences")
    schedule = balance_steps(sequences.drop("ids"), n_ranks).drop("pieces")
    return publish(schedule, f"{output}/schedule")


def write_shards(
    spark: SparkSession,
    table: str,
    output: str,
    key: str = "doc_id",
    n_regions: int = 2,
    racks_per_region: int = 2,
    shards_per_rack: int = 2,
) -> DataFrame:
    """Publish a table partitioned by shard, with a contiguous range of slots in each file."""
    topology = Topology.regular(n_regions, racks_per_region, shards_per_rack)
    sharded = assign_shards(read_table(spark, table), topology, key, order_key=key)
    return publish(sharded.orderBy("shard", "slot"), output, partition_by=["shard"])

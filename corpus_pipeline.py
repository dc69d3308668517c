"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from phaseband.llm import queries
from phaseband.llm.exact_dedup import drop_exact_duplicates
from phaseband.llm.frames import nest_row, unnest_row
from phaseband.llm.simhash import drop_near_duplicates
from phaseband.workspace import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels table and drop flagged rows. Keeps null texts."""
    model = queries.train_toxicity_model(
        docs, queries.corpus_table(spark, sf_dir, "labels")
    )
    return model.clean_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its word budget, preserving document ids.

    The document that crosses a source's budget is truncated and its ``n_chars`` is updated. Texts
    with no words are dropped.
    """
    mix_plan = queries.plan_weighted_mix(
        nest_row(docs, doc_id="doc_id", text="text", source="source")
    )
    overrides = {"text": "text"}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = "if(text = row.text, row.n_chars, length(text))"
    return unnest_row(mix_plan.mixed_documents(), **overrides)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence segment. Repeated rows are packed separately."""
    return queries.build_packed_segments(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    workspace = scratch_folder(spark, "corpus")
    docs = queries.corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs

"""Scale and encode traffic measurements, saving the fitted transformers for reuse."""

from pyspark.sql import DataFrame, SparkSession

from phaseband.operators.encoding import Categories, InputEncoder
from phaseband.operators.scaling import Scaler
from phaseband.operators.traffic import ACTUAL, deduplicate_requests
from phaseband.sources.files import Document
from phaseband.sources.schemas import MEASURES, SCHEMAS
from phaseband.sources.tables import publish, read_table, get_table_path
from phaseband.workspace import scratch_folder


def build_feature_table(spark: SparkSession, traffic: str, output: str) -> DataFrame:
    """Publish ``features`` with missing values imputed, and save the fitted ``encoder``."""
    traffic_df = read_table(spark, traffic)
    encoder = InputEncoder.fit(traffic_df)
    Document(spark, f"{output}/encoder").save(encoder.to_json())
    encoded_df = encoder.encode(traffic_df, "row_id", f"{ACTUAL} AS label")
    features_df = encoded_df.selectExpr(
        "key AS row_id", f"{encoder.features()} AS features", "label"
    )
    return publish(features_df, f"{output}/features")


def bandwidth_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scaled measures, one-hot encoded application and label for each traffic row."""
    return build_feature_table(
        spark, get_table_path(folder, "traffic"), scratch_folder(spark, "features")
    )


def scale_requests(
    spark: SparkSession, traffic: str, requests: str, output: str
) -> DataFrame:
    """Fit a standard scaler on historical traffic, save it as ``scaler`` and scale new requests."""
    scaler = Scaler.fit_standard(
        read_table(spark, traffic, SCHEMAS["traffic"]), MEASURES
    )
    Document(spark, f"{output}/scaler").save(scaler.to_json())
    requests_df = read_table(spark, requests, SCHEMAS["traffic_requests"]).select(
        "request_id", *MEASURES
    )
    return scaler.transform(deduplicate_requests(requests_df))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each request's measures to z-scores using statistics from historical traffic."""
    traffic_path = get_table_path(folder, "traffic")
    requests_path = get_table_path(folder, "traffic_requests")
    return scale_requests(
        spark, traffic_path, requests_path, scratch_folder(spark, "scaling")
    )


def encode_requests(
    spark: SparkSession, traffic: str, requests: str, output: str
) -> DataFrame:
    """Fit and save application ``categories`` from historical traffic, then encode new requests."""
    categories = Categories.fit(read_table(spark, traffic))
    Document(spark, f"{output}/categories").save(categories.to_json())
    requests_df = deduplicate_requests(read_table(spark, requests).drop(*MEASURES))
    return categories.transform(requests_df).select(
        "request_id", "indicator_name", "indicators"
    )


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each request's application using the categories from historical traffic."""
    traffic_path = get_table_path(folder, "traffic")
    requests_path = get_table_path(folder, "traffic_requests")
    return encode_requests(
        spark, traffic_path, requests_path, scratch_folder(spark, "encoding")
    )

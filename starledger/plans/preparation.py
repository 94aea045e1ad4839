"""Individual transformation steps from raw input to the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import products, ratings, reviews
from starledger.operators.parsing import parse_lines
from starledger.operators.product_json import count_field_types
from starledger.schemas import PAIR_KEY, RATING_SCHEMA
from starledger.sources.tables import read_table


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages into four typed fields, using the placeholder rating for malformed lines."""
    parsed = parse_lines(read_table(spark, data_dir, "rating_messages"))
    return parsed.select("msg_id", *RATING_SCHEMA.names, "malformed")


def key_and_date_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each rating's upsert key and convert its epoch seconds to a timestamp and UTC string."""
    keyed = ratings.with_key_and_date(read_table(spark, data_dir, "ratings"))
    return keyed.select(
        "id", *PAIR_KEY, "overall", "review_date_time", "review_date_text"
    )


def dedupe_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by reviewer, product and time, counting the copies of each event."""
    return ratings.deduplicate_events(read_table(spark, data_dir, "ratings"))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating per reviewer and product."""
    return ratings.current_ratings(read_table(spark, data_dir, "ratings"))


def one_record_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate metadata to one flat row per product, flagging conflicting records."""
    return products.deduplicate_products(read_table(spark, data_dir, "product_meta"))


def enrich_ratings_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to product metadata without dropping or duplicating rows."""
    metadata = read_table(spark, data_dir, "product_meta")
    raw_ratings = read_table(spark, data_dir, "ratings").select(*PAIR_KEY, "overall")
    return products.enrich(
        raw_ratings, products.latest_records(metadata, products.FLAT_FIELDS)
    )


def discover_metadata_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each field and type in the incoming product JSON."""
    return count_field_types(read_table(spark, data_dir, "metadata_updates"))


def parse_document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each index request's date into a timestamp and report which format matched."""
    parsed = reviews.read_document_dates(
        read_table(spark, data_dir, "review_documents")
    )
    return parsed.select("request_no", "parsed_time", "matched_format")


def index_keyword_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index request's exact-match keyword fields, null if over the length limit."""
    documents = reviews.with_keyword_fields(
        read_table(spark, data_dir, "review_documents")
    )
    return documents.select(
        "request_no", *[f"{name}_raw" for name in reviews.KEYWORD_FIELDS]
    )

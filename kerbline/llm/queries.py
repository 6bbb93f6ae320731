"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.llm.exact_dedup import find_exact_duplicates
from kerbline.llm.mixing import Curriculum, assign_schedules_round_robin
from kerbline.llm.near_duplicates import near_duplicate_classes
from kerbline.llm.packing import tokenize_and_split, pack_pieces
from kerbline.llm.quality import (
    QualityRanker,
    document_features,
    fit_ranker_from_labels,
)
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.tokens import Vocabulary
from kerbline.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from kerbline.sources.files import escape_glob
from kerbline.sources.scratch import resolve_output_folder

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Weights at the start, middle and end of training, with means of 5, 2 and 1.
SOURCE_SCHEDULES = ((7, 5, 3), (2, 2, 2), (0.5, 0.75, 2))
PACKED_END_ID = 0
STORED_END_ID = 2

EXACT_COPIES_SQL = """
WITH digests AS (
    SELECT
        doc_id,
        sha256(translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the third of documents held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_ranker(
    spark: SparkSession, data_dir: str, features: DataFrame
) -> QualityRanker:
    """Fit a quality ranker on the labels outside the held-out split."""
    return fit_ranker_from_labels(
        features, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum with a budget of 1.5x the corpus and at most two epochs per source."""
    return Curriculum(
        assign_schedules_round_robin(docs, SOURCE_SCHEDULES), budget=1.5, max_epochs=2
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    docs = read_table(spark, data_dir, "documents")
    return pack_pieces(
        tokenize_and_split(docs, Vocabulary.default(PACKED_END_ID)).drop("ids")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the retained id and the size of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to similarity to rule-matched URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is accepted."""
    features = document_features(read_table(spark, data_dir, "documents"))
    score = quality_ranker(spark, data_dir, features).score(F.col("features"))
    scored_df = features.select("doc_id", *named(held_out=held_out(), score=score))
    return scored_df.withColumn("predicted", F.expr("int(score >= 0.5)"))


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and summarize the decoded ids."""
    output_dir = resolve_output_folder(spark, output)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, Vocabulary.default(STORED_END_ID))
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    columns = ("doc_id", "size", "source_size", "target", "taken")
    position_exprs = (
        "get(positions, 0) AS first_position",
        "array_max(positions) AS last_position",
    )
    usage_df = (
        curriculum(docs).usage(docs).selectExpr(*columns, "source", *position_exprs)
    )
    return usage_df.orderBy(F.asc_nulls_last("first_position"), "doc_id")

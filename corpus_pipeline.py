"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage's output is written to
shared storage before the next stage reads it, so executor loss never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm import queries
from kerbline.llm.exact_dedup import drop_exact_duplicates
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.packing import tokenize_and_split, pack_pieces
from kerbline.llm.phases import with_phase
from kerbline.llm.quality import document_features
from kerbline.llm.tokens import Vocabulary
from kerbline.session import start_session
from kerbline.sources.scratch import Workspace, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality ranker.

    Null text is scored as an empty string, and identical texts are kept or dropped together.
    All rows are kept unless the labels include both classes.
    """
    return queries.quality_ranker(spark, sf_dir, document_features(docs)).keep_accepted(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest ``doc_id``. Null and empty text compare equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of near-duplicate texts.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document at most twice, in training order.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    return queries.curriculum(docs).mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its 16-bit token ``ids`` and sequence position.

    A document sampled twice is packed twice. Null or empty text yields only the end token.
    Sequences are numbered by the training ``phase`` assigned to their documents during mixing.
    """
    vocabulary = Vocabulary.default(queries.PACKED_END_ID)
    chunks = tokenize_and_split(with_phase(docs), vocabulary, id_bytes=2, phase="phase")
    return pack_pieces(chunks, phase="phase")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir), docs)
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )

"""Test the pipeline end to end on injected duplicates and synthetic low-quality documents."""

from collections import Counter

import corpus_pipeline
from kerbline.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    token_ids,
    with_clashing_columns,
)


def write_corpus(spark, data_dir, rows, labels):
    docs_df = with_clashing_columns(documents(spark, rows))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return docs_df


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [
        (100 + n, generate_text(100 + n, 20 + 10 * n), f"s{n % 4}") for n in range(60)
    ]
    noisy = [
        (200 + n, generate_text(200 + n, 80).replace(" ", " | ")) for n in range(20)
    ]
    duplicates = [
        (300, clean[50][1].replace("an", "AN")),
        (301, replace_words(clean[51][1], 0, 3)),
    ]
    labels = [(row[0], 1) for row in [*clean[:40], EDGE_CASE_ROWS[4]]] + [
        (r[0], 0) for r in noisy[:12]
    ]
    docs_df = write_corpus(
        spark, tmp_path, [*EDGE_CASE_ROWS, *clean, *noisy, *duplicates], labels
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or results[-1].dtypes == docs_df.dtypes
        results.append(
            materialize(stage(spark, [docs_df, *results][-1], str(tmp_path)))
        )
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.filter("doc_id >= 100").collect())
        for df in results[:4]
    )
    assert filtered == Counter([*range(100, 160), 300, 301])
    assert filtered - exact_deduped == Counter(
        [150]
    ) and exact_deduped - near_deduped == Counter([301])
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) == 2

    texts = [row.text for row in results[3].collect()]
    assert results[4].groupBy().sum("length").first()[0] == sum(
        map(len, token_ids(texts, 0))
    )


def test_packing_preserves_curriculum_order(spark, tmp_path):
    rows = [(n, generate_text(n, 20 + n % 150), "abc"[n % 3]) for n in range(900)]
    mixed_df = materialize(
        corpus_pipeline.mix_sources(spark, documents(spark, rows), str(tmp_path))
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, mixed_df, str(tmp_path)).orderBy(
        "sequence_id"
    )
    sources = ["abc"[row.doc_id % 3] for row in pieces_df.collect()]
    early = Counter(sources[: len(sources) // 4])
    late = Counter(sources[-len(sources) // 4 :])
    assert early["a"] > 1.5 * late["a"] and late["c"] > 2 * early["c"]


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

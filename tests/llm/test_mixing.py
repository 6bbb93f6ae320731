"""Test curriculum targets against iterative reallocation, and positions against schedule integrals."""

from collections import Counter

import numpy as np
import pytest

from kerbline.llm import queries
from kerbline.llm.mixing import Curriculum
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_or_cross_join,
    documents,
    generate_text,
    with_clashing_columns,
)

SCHEDULES_SCHEMA = "source string, weights array<double>"


def reference_capped_allocation(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def test_targets_are_reallocated_and_met_within_half_a_document(spark, like_a_cluster):
    sources = ["hot"] * 6 + ["B", "a", "a", "", "é", None, None]
    rows = [(n, generate_text(n, 1 + n % 30), sources[n % 13]) for n in range(400)] + [
        (400, "", "void")
    ]
    docs_df = documents(spark, rows)
    plan_df = queries.curriculum(docs_df).plan(docs_df)
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    for row in plan_df.collect():
        sizes[row.source] += len(rows[row.doc_id][1].split())
        sampled_words[row.source] += row["size"] * len(row.positions)
        targets[row.source] = row.target
        assert len(row.positions) <= 2
    assert targets == pytest.approx(reference_capped_allocation(sizes))
    assert all(
        abs(sampled_words[source] - target) <= 15 for source, target in targets.items()
    )
    assert_no_python_or_cross_join(plan_df)
    repartitioned_plan_df = (
        queries.curriculum(docs_df)
        .plan(docs_df.repartition(3))
        .select("doc_id", "positions")
    )
    assert sorted(repartitioned_plan_df.collect()) == sorted(
        plan_df.select("doc_id", "positions").collect()
    )


def test_mix_follows_weight_schedules_over_time(spark):
    schedules = {
        "early": [4.0, 0.0],
        "late": [0.0, 0.0, 4.0, 4.0],
        "steady": [2.0, 2.0],
    }
    sources = [*schedules, "unscheduled"]
    docs_df = documents(spark, [(n, f"word{n}", sources[n % 4]) for n in range(1200)])
    curriculum = Curriculum(
        spark.createDataFrame(schedules.items(), SCHEDULES_SCHEMA), budget=0.75
    )
    source_order = [row.source for row in curriculum.mix(docs_df).collect()]
    assert Counter(source_order) == dict.fromkeys(schedules, 300)

    times = (np.arange(900) + 0.5) / 900
    plan = curriculum.plan(docs_df).filter("source <> 'unscheduled'").collect()
    assert source_order == [
        row.source for row in sorted(plan, key=lambda r: (r.positions, r.draw))
    ]
    for source, weights in schedules.items():
        cum_weights = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(weights)), weights)
        )
        positions = sorted(row.positions[0] for row in plan if row.source == source)
        assert (
            np.abs(
                np.searchsorted(positions, times) - 300 * cum_weights / cum_weights[-1]
            ).max()
            < 1
        )


def test_edge_case_rows_are_sampled_twice_unless_blank(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    schedules_df = queries.curriculum(docs_df).schedules
    mixed_df = Curriculum(schedules_df, budget=5, max_epochs=2).mix(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(tuple(row[:3]) for row in mixed_df.collect()) == Counter(
        2 * EDGE_CASE_ROWS[3:]
    )
    assert_no_python_or_cross_join(mixed_df)


def test_reported_word_counts_match_mix_output(spark, tmp_path, monkeypatch):
    rows = [
        (1, "a b", "web"),
        (1, "a b", "web"),
        (None, "c d e", "web"),
        (2, "f", "web"),
    ]
    documents(spark, [*rows, (3, None, "web")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    two_epoch_curriculum = Curriculum(
        spark.createDataFrame([("web", [1.0, 1.0])], SCHEDULES_SCHEMA), 2, 2
    )
    original_mixed = Curriculum._mixed
    monkeypatch.setattr(queries, "curriculum", lambda docs: two_epoch_curriculum)
    # The counts must reflect a document dropped from the mix, even if the plan included it.
    monkeypatch.setattr(
        Curriculum, "_mixed", lambda *args: original_mixed(*args).filter("text <> 'f'")
    )
    actual = (
        queries.source_mix(spark, str(tmp_path)).select("doc_id", "taken").collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        [(1, 4), (1, 4), (None, 6), (2, 0), (3, 0)]
    )


def test_rejects_negative_weight(spark):
    curriculum = Curriculum(
        spark.createDataFrame([("web", [1.0, -1.0])], SCHEDULES_SCHEMA)
    )
    with pytest.raises(Exception, match="bad weight schedule"):
        curriculum.plan(documents(spark, [(1, "word")]))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    docs_df = documents(spark, rows)
    assert queries.curriculum(docs_df).mix(docs_df).collect() == []

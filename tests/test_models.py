"""Test that models beat simple baselines on held-out rentals without leaking post-cutoff data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.definitions import resolve_sql_dependencies
from kerbline.facts import rental_facts
from kerbline.models import (
    anomalies,
    audits,
    customers,
    demand,
    queries,
    recommendations,
    rentals,
)
from kerbline.sources.tables import Tables
from tests.comparing import assert_same_rows, to_tuples, run_sql
from tests.samples import BASE_TIME, make_df, make_rental, write_tables

MIDYEAR = date(2024, 7, 1)
MID_MONTH_CUTOFF = date(2024, 3, 13)
ALL_MODELS = [
    queries.rental_price_model,
    queries.rental_duration_model,
    queries.location_demand_forecast,
    queries.user_churn_model,
    queries.user_spending_segments,
    queries.vehicle_recommendations,
    queries.suspicious_rental_scores,
]
AUDIT_COLUMNS = ("finding", "likeliest_finding", "fault_probability")


def fetch_sql_rows(data_dir, sql):
    return to_tuples(run_sql(data_dir, resolve_sql_dependencies(sql)))


def area_under_curve(scores, labels):
    ranks, n_pos = scores.rank(), labels.sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (~labels).sum())


def test_price_model_beats_median_baseline(spark, medium_dir):
    median_sql = f"SELECT median(amount) FROM timed_facts WHERE amount > 0 AND started < '{MIDYEAR}'"
    [(median,)] = fetch_sql_rows(medium_dir, median_sql)
    result_pdf = queries.rental_price_model(spark, medium_dir).toPandas()
    error = (result_pdf.predicted_amount / result_pdf.total_amount - 1).abs().median()
    assert error <= 0.3 * (median / result_pdf.total_amount - 1).abs().median()


def test_duration_model_beats_median_baseline(spark, medium_dir):
    median_sql = (
        f"SELECT median(length_hours) FROM timed_facts WHERE ended < '{MIDYEAR}'"
    )
    [(median,)] = fetch_sql_rows(medium_dir, median_sql)
    result_pdf = queries.rental_duration_model(spark, medium_dir).toPandas()
    error = np.log(result_pdf.predicted_hours / result_pdf.actual_hours).abs().mean()
    assert error <= 0.8 * np.log(median / result_pdf.actual_hours).abs().mean()


@pytest.mark.parametrize(
    ("model", "usable", "hidden", "altered"),
    [
        (rentals.rental_price_model, "amount > 0", "total_amount", "total_amount * 3"),
        (
            rentals.rental_duration_model,
            "true",
            "rental_end_time",
            "'2031-01-01 00:00:00'",
        ),
    ],
)
@pytest.mark.usefixtures("like_a_cluster")
def test_predicts_all_held_out_rentals_without_target_leakage(
    spark, awkward_dir, model, usable, hidden, altered
):
    tables = Tables.parquet(spark, awkward_dir)
    is_held_out = f"day >= DATE '{MID_MONTH_CUTOFF}' AND seconds > 0"
    perturbed_df = tables.facts.withColumn(
        hidden, F.expr(f"IF({is_held_out}, {altered}, {hidden})")
    )
    predictions, perturbed_predictions = (
        [
            (*row[:2], row[3])
            for row in to_tuples(model(df, tables.vehicles, MID_MONTH_CUTOFF))
        ]
        for df in (tables.facts, rental_facts(perturbed_df))
    )
    expected_sql = f"FROM timed_facts SELECT rental_id, started WHERE started >= '{MID_MONTH_CUTOFF}'"
    assert_same_rows(
        [row[:2] for row in perturbed_predictions],
        fetch_sql_rows(awkward_dir, f"{expected_sql} AND {usable}"),
    )
    assert all(0 < prediction < np.inf for *_, prediction in predictions)
    assert_same_rows(perturbed_predictions, predictions, tolerance=1e-6)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    sql = "SELECT pickup_location, start_day, count(*) FROM facts GROUP BY ALL"
    actual = {
        (location, day): count
        for location, day, count in fetch_sql_rows(medium_dir, sql)
    }
    result = to_tuples(queries.location_demand_forecast(spark, medium_dir))
    cutoff = date(2024, 12, 4)

    error = naive_error = 0
    for location, day, pickups, predicted in result:
        assert pickups == actual.get((location, day), 0)
        baseline = actual.get(
            (location, cutoff + timedelta((day - cutoff).days % 7 - 7)), 0
        )
        error += (predicted - pickups) ** 2
        naive_error += (baseline - pickups) ** 2
    train_locations = {
        location
        for location, day in actual
        if location is not None and day and day < cutoff
    }
    assert len(result) == 28 * len(train_locations)
    assert error < 0.7 * naive_error
    assert sum(row[3] for row in result) == pytest.approx(
        sum(row[2] for row in result), rel=0.2
    )


def test_total_forecast_captures_weekly_seasonality_and_handles_sparse_history():
    history = {offset: 30 if offset % 7 == 2 else 10 for offset in range(-70, 0)}
    assert demand.forecast_total_demand(history, 7) == pytest.approx(
        [10, 10, 30, 10, 10, 10, 10]
    )
    assert demand.forecast_total_demand({-1: 4}, 3) == pytest.approx([4, 4, 4])
    assert demand.forecast_total_demand({-500: 4}, 3) == pytest.approx([0, 0, 0])


def test_forecast_uses_full_five_year_history_and_locations_sum_to_total(spark):
    totals = {offset: 3 + offset % 2 for offset in range(-5 * 365, 0)}
    forecast = demand.forecast_total_demand(totals, 28)
    for offset in totals:
        assert (
            demand.forecast_total_demand(totals | {offset: 900}, 28) != forecast
        ).any()

    rows = [
        make_rental(
            "r", 24 * offset, 24 * offset + 1, pickup_location=i + (offset < -1200)
        )
        for offset, pickups in totals.items()
        for i in range(pickups)
    ]
    facts_df = rental_facts(make_df(spark, "rental_transactions", rows))
    result_df = demand.location_demand_forecast(facts_df, BASE_TIME.date())
    assert sum(row[3] for row in to_tuples(result_df)) == pytest.approx(
        forecast.sum(), rel=1e-9
    )


def test_churn_scores_separate_churned_from_retained_users(spark, medium_dir):
    result_df = queries.user_churn_model(spark, medium_dir)
    expected_sql = """
        SELECT
            user_id,
            count(*) FILTER (started < '2024-10-01') AS past,
            count(*) FILTER (start_day BETWEEN '2024-10-01' AND '2024-12-29') = 0
        FROM facts WHERE user_id IS NOT NULL GROUP BY user_id HAVING past > 0
    """
    assert_same_rows(
        result_df.drop("churn_probability"), fetch_sql_rows(medium_dir, expected_sql)
    )
    scored_pdf = result_df.toPandas()
    assert scored_pdf.churn_probability.between(0, 1).all()
    assert area_under_curve(scored_pdf.churn_probability, scored_pdf.churned) >= 0.75


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (demand.location_demand_forecast, "actual_pickups"),
        (customers.user_churn_model, "churned"),
    ],
)
def test_post_cutoff_rentals_do_not_affect_predictions(
    spark, awkward_dir, model, outcome
):
    facts_df = Tables.parquet(spark, awkward_dir).facts
    expected_df = model(
        facts_df.where(F.col("day") < MID_MONTH_CUTOFF), MID_MONTH_CUTOFF
    )
    assert_same_rows(
        model(facts_df, MID_MONTH_CUTOFF).drop(outcome), expected_df.drop(outcome), 1e-6
    )


def test_segmentation_yields_five_low_variance_clusters(spark, medium_dir):
    users_pdf = queries.user_spending_segments(spark, medium_dir).toPandas()
    features = np.log(users_pdf[list(customers.SEGMENT_FEATURES)])
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(users_pdf.segment).transform("mean")
    assert set(users_pdf.segment) == set(range(5))
    assert (residuals**2).sum(axis=1).sum() <= 0.35 * (features**2).sum(axis=1).sum()


def test_segments_include_per_user_metrics(spark, awkward_dir):
    expected_sql = """
        SELECT user_id, count(*), avg(amount), avg(length_hours)
        FROM timed_facts WHERE user_id IS NOT NULL AND amount > 0 GROUP BY user_id
    """
    users_df = queries.user_spending_segments(spark, awkward_dir)
    assert_same_rows(
        users_df.drop("segment"), fetch_sql_rows(awkward_dir, expected_sql)
    )


def best_offers_sql(cutoff, score_expr):
    """Build SQL that scores every offer a user has not rented and keeps the top five per user."""
    return f"""
        WITH taken AS (
            SELECT user_id, vehicle_type, brand, count(*) AS rentals
            FROM facts JOIN (SELECT DISTINCT vehicle_id, vehicle_type, brand FROM vehicles)
                USING (vehicle_id)
            WHERE started < '{cutoff}' AND user_id NOT NULL AND vehicle_type || brand NOT NULL
            GROUP BY ALL
        ),
        offers AS (
            SELECT vehicle_type, brand, count(*) AS users,
                sum(sum(rentals)) OVER (PARTITION BY vehicle_type) / sum(sum(rentals)) OVER ()
                    AS type_share
            FROM taken GROUP BY vehicle_type, brand
        )
        SELECT user_id,
            row_number() OVER (PARTITION BY user_id ORDER BY {score_expr} DESC, vehicle_type, brand)
                AS place,
            vehicle_type, brand
        FROM (SELECT DISTINCT user_id FROM taken) CROSS JOIN offers
        ANTI JOIN taken USING (user_id, vehicle_type, brand)
        LEFT JOIN (SELECT user_id, vehicle_type, sum(rentals) AS own FROM taken GROUP BY ALL)
            USING (user_id, vehicle_type)
        QUALIFY place <= 5
    """


@pytest.mark.usefixtures("like_a_cluster")
def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    score_expr = f"users * (1 + coalesce(own, 0) / ({recommendations.PRIOR_RENTALS} * type_share))"
    assert_same_rows(
        queries.vehicle_recommendations(spark, awkward_dir, MID_MONTH_CUTOFF),
        fetch_sql_rows(awkward_dir, best_offers_sql(MID_MONTH_CUTOFF, score_expr)),
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_dir):
    sql = "SELECT user_id, vehicle_type, brand FROM facts JOIN vehicles USING (vehicle_id)"
    held_out_rentals = set(
        fetch_sql_rows(medium_dir, f"{sql} WHERE started >= '{MIDYEAR}'")
    )

    def count_users_with_hit(rows):
        return len(
            {user for user, _, *offer in rows if (user, *offer) in held_out_rentals}
        )

    baseline = fetch_sql_rows(medium_dir, best_offers_sql(MIDYEAR, "users"))
    assert count_users_with_hit(
        to_tuples(queries.vehicle_recommendations(spark, medium_dir))
    ) > count_users_with_hit(baseline)


def test_injected_anomalies_score_high_with_correct_reason(spark, medium_dir):
    tables = Tables.parquet(spark, medium_dir)
    overrides_by_reason = {
        "price": {"total_amount": F.expr("total_amount / 40")},
        "length": {
            "rental_end_time": F.expr(
                "string(timestamp_seconds(started + 500 * seconds))"
            )
        },
        "route": {"dropoff_location": F.expr("-1000 - abs(hash(rental_id) % 1000)")},
        "account": {"user_id": F.expr("'stranger ' || rental_id")},
    }
    # Null the amount so that a wrong end time cannot be misclassified as a price anomaly.
    overrides_by_reason["length"]["total_amount"] = F.lit(None).cast("double")
    normal_df = (
        tables.facts.where("amount > 0 AND hours > 0").orderBy("rental_id").limit(15)
    )
    df = tables.facts
    for reason, overrides in overrides_by_reason.items():
        df = df.union(
            normal_df.withColumns(overrides).withColumn("rental_id", F.lit(reason))
        )
    scored = anomalies.suspicious_rental_scores(
        rental_facts(df), tables.users, tables.vehicles
    )
    scored = scored.toPandas()

    assert len(scored) == df.count()
    assert np.isfinite(scored.score).all()
    for reason in overrides_by_reason:
        is_injected = scored.rental_id == reason
        assert area_under_curve(scored.score, is_injected) > 0.9
        assert scored.main_reason[is_injected].mode()[0] == reason


def test_anomaly_scores_rank_each_audit_fault_above_valid_rentals(spark, medium_dir):
    tables = Tables.parquet(spark, medium_dir)
    audited_df = tables.rental_audits.where("finding IS NOT NULL")
    audited_df = audited_df.withColumn("rental_id", F.col("finding")).select(
        tables.rentals.columns
    )
    facts_df = rental_facts(
        tables.rentals.withColumn("rental_id", F.lit("")).union(audited_df)
    )
    scored_pdf = anomalies.suspicious_rental_scores(
        facts_df, tables.users, tables.vehicles
    ).toPandas()
    for finding in audits.FINDINGS[1:]:
        subset_pdf = scored_pdf[scored_pdf.rental_id.isin(["ok", finding])]
        assert (
            area_under_curve(subset_pdf.score, subset_pdf.rental_id == finding) > 0.75
        )


def test_triage_predicts_held_out_findings(spark, medium_dir):
    triage_df = queries.audit_triage(spark, medium_dir)
    assert triage_df.count() == Tables.parquet(spark, medium_dir).rental_audits.count()
    test_pdf = (
        triage_df.where("held_out AND finding IS NOT NULL")
        .select(*AUDIT_COLUMNS)
        .toPandas()
    )
    assert (test_pdf.finding == test_pdf.likeliest_finding).mean() > 0.8
    assert area_under_curve(test_pdf.fault_probability, test_pdf.finding != "ok") > 0.9


def test_triage_defaults_to_ok_without_labeled_audits(spark, tmp_path):
    open_audits = [{"audit_id": 1}, make_rental("r", audit_id=2)]
    triage_df = queries.audit_triage(
        spark, write_tables(tmp_path, rental_audits=open_audits)
    )
    assert to_tuples(triage_df.select(*AUDIT_COLUMNS)) == [(None, "ok", 0.0)] * 2


@pytest.mark.parametrize(
    "query", [queries.user_spending_segments, queries.suspicious_rental_scores]
)
def test_dirty_rows_get_non_null_predictions(spark, awkward_dir, query):
    predictions = [row[-1] for row in to_tuples(query(spark, awkward_dir))]
    assert len(set(predictions)) > 1
    assert None not in predictions


@pytest.mark.parametrize("query", ALL_MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert to_tuples(query(spark, empty_dir)) == []


@pytest.mark.parametrize("query", ALL_MODELS)
def test_models_train_on_a_single_rental(spark, tmp_path, query):
    rows = [
        make_rental("early"),
        make_rental("late", 7000, 7002, user_id="u2", total_amount=25.0),
    ]
    result = to_tuples(query(spark, write_tables(tmp_path, rental_transactions=rows)))
    assert result or query is queries.vehicle_recommendations
    assert all(
        np.isfinite(value)
        for row in result
        for value in row
        if isinstance(value, float)
    )

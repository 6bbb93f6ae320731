"""Predict the findings of open rental audits with a classifier trained on closed audits."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.facts import rental_facts
from kerbline.functions import named
from kerbline.models.anomalies import (
    DEVIATIONS,
    SURPRISAL_COLUMNS,
    build_anomaly_features,
)
from kerbline.models.effects import assemble_features, linear_model_sql
from kerbline.sources.scratch import materialize

FINDINGS = ("ok", "wrong_amount", "wrong_length", "wrong_route", "misused_account")
# Interaction terms separate the findings: a wrong end time moves duration and price in opposite
# directions, a wrong amount leaves duration unchanged, and misuse moves duration and spend together.
FEATURES = (
    *SURPRISAL_COLUMNS,
    *(f"abs({name})" for name in DEVIATIONS),
    *(f"least(abs({name}), 0.7)" for name in DEVIATIONS),
    "price * own_length",
    "price * own_amount",
    "own_length * own_amount",
    "price * rare_route",
)
MAX_DEVIATION = 3
FOLDS = 5


def audit_triage(
    audits: DataFrame, rentals: DataFrame, users: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Predict each audit's ``likeliest_finding`` and the ``fault_probability`` that it is not ok.

    Features of audited rentals are computed against the full rental history, and a multinomial
    logistic regression is trained on the closed audits. A fifth of the rentals are ``held_out`` for
    evaluation; open audits are also marked ``held_out``.
    """
    facts = rental_facts(rentals.unionByName(audits, allowMissingColumns=True))
    clip_sql = (
        f"greatest(-{MAX_DEVIATION}, least(nvl({{}}, 0), {MAX_DEVIATION}))".format
    )
    is_held_out = f"finding IS NULL OR pmod(xxhash64(nvl(rental_id, string(audit_id))), {FOLDS}) = 0"
    features = materialize(
        build_anomaly_features(
            facts, users, vehicles, "audit_id", "finding", only="audit_id IS NOT NULL"
        )
        .withColumns({name: F.expr(clip_sql(name)) for name in DEVIATIONS})
        .withColumn("held_out", F.expr(is_held_out))
    )
    log_odds = _fit_finding_classifier(
        features.filter(~F.col("held_out") & F.col("finding").isin(*FINDINGS))
    )
    class_structs = ", ".join(
        f"struct({expr} AS odds, '{name}' AS name)" for name, expr in log_odds
    )
    sum_exp_sql = (
        "aggregate({}, 0D, (total, each) -> total + exp(each.odds - best.odds))".format
    )
    probability = (
        sum_exp_sql("filter(options, each -> each.name <> 'ok')")
        + " / "
        + sum_exp_sql("options")
    )
    prediction_columns = named(
        likeliest_finding="best.name", fault_probability=probability
    )
    return (
        features.withColumn("options", F.expr(f"array({class_structs})"))
        .withColumn("best", F.array_max("options"))
        .select("audit_id", "rental_id", "finding", "held_out", *prediction_columns)
    )


def _fit_finding_classifier(closed_audits: DataFrame) -> list[tuple[str, str]]:
    """Fit the classifier and return each observed finding with a SQL expression for its log odds."""
    classes = sorted(
        row.finding for row in closed_audits.select("finding").distinct().collect()
    )
    if len(classes) < 2:
        return [(name, "0D") for name in classes or FINDINGS[:1]]
    label = (F.array_position(F.lit(classes), F.col("finding")) - 1).cast("double")
    estimator = LogisticRegression(family="multinomial", regParam=2e-3, tol=1e-4)
    model = estimator.fit(
        assemble_features(closed_audits.withColumn("label", label), FEATURES, "label")
    )
    class_params = zip(
        classes, model.interceptVector, model.coefficientMatrix.toArray(), strict=True
    )
    return [
        (name, linear_model_sql(intercept, weights, FEATURES))
        for name, intercept, weights in class_params
    ]

"""Detection of metrics that changed between two publications."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions import named
from kerbline.operators.stacking import union_all
from kerbline.sources.files import escape_glob

# The key column and count column of each compared table.
COMPARED_TABLES = {
    "location_performance": ("pickup_location", "total_transactions"),
    "vehicle_type_performance": ("vehicle_type", "total_rentals"),
    "daily_metrics": ("rental_date", "total_transactions"),
    "user_metrics": ("user_id", "total_transactions"),
}
# Published counts are never null, so a null means the group is missing from that version.
CHANGE_TYPE_SQL = """CASE
    WHEN old_transactions IS NULL THEN 'added'
    WHEN new_transactions IS NULL THEN 'removed'
    WHEN old_transactions <> new_transactions
        OR isnull(old_revenue) <> isnull(new_revenue)
        OR abs(old_revenue - new_revenue) > 0.005 THEN 'restated'
END"""


def compare_publications(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Return the locations, vehicle types, days and users that were added, removed or restated.

    Duplicate keys count once, and null is treated as a regular key. Both versions are compared in
    one aggregation, so even a skewed key is partially aggregated before the shuffle.
    """
    version_dirs = {"old": old_dir, "new": new_dir}
    published = union_all(
        spark.read.parquet(escape_glob(f"{version_dir}/{table}")).selectExpr(
            f"'{version}' AS version",
            f"'{table}' AS table_name",
            f"{key_col} AS group_key",
            f"{count_col} AS transactions",
            "total_revenue AS revenue",
        )
        for version, version_dir in version_dirs.items()
        for table, (key_col, count_col) in COMPARED_TABLES.items()
    )
    metric_aggs = {
        f"{version}_{metric}": f"max({metric}) FILTER (WHERE version = '{version}')"
        for metric in ("transactions", "revenue")
        for version in version_dirs
    }
    return (
        published.groupBy("table_name", "group_key")
        .agg(*named(**metric_aggs))
        .select("table_name", "group_key", *named(change=CHANGE_TYPE_SQL), *metric_aggs)
        .filter("change IS NOT NULL")
    )

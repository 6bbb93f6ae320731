"""Top-N SQL queries over the registered KPI tables for the three recurring business questions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.catalog import safe_identifier, save_result


@dataclass(frozen=True)
class TopNQuery:
    """A query for the top rows of a published table by ``measure`` rounded to two decimals."""

    name: str
    table: str
    labels: tuple[str, ...]
    measure: str
    tie_breakers: tuple[str, ...]
    limit: int

    def sql(self, database: str) -> str:
        """Build the SQL statement, which Spark executes as a top-k without a full sort."""
        tie_breaker_sql = ", ".join(f"{name} NULLS LAST" for name in self.tie_breakers)
        return f"""
            SELECT {", ".join(self.labels)}, {self.measure}
            FROM {safe_identifier(database, self.table)}
            ORDER BY round({self.measure}, 2) DESC NULLS LAST, {tie_breaker_sql}
            LIMIT {self.limit}
        """

    def answer(
        self,
        spark: SparkSession,
        database: str,
        results_dir: str,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Run the query, save the result to ``<results_dir>/<name>`` and return it."""
        return save_result(
            spark, self.sql(database), f"{results_dir}/{self.name}", file_format
        )

    def listing(self, result_df: DataFrame) -> DataFrame:
        """Project a result to ``question``, ``position``, ``label`` and ``value`` for a union."""
        order_by_clause = "ORDER BY round(value, 2) DESC NULLS LAST, label NULLS LAST"
        return result_df.selectExpr(
            f"'{self.name}' AS question",
            f"{self.labels[0]} AS label",
            f"double({self.measure}) AS value",
        ).selectExpr(
            "question",
            f"row_number() OVER (PARTITION BY question {order_by_clause}) AS position",
            "label",
            "value",
        )


TOP_LOCATION = TopNQuery(
    name="top_location",
    table="location_performance",
    labels=("location_name", "city", "state"),
    measure="total_revenue",
    tie_breakers=("pickup_location", "location_name", "city", "state"),
    limit=1,
)
TOP_VEHICLE_TYPE = TopNQuery(
    name="top_vehicle_type",
    table="vehicle_type_performance",
    labels=("vehicle_type",),
    measure="total_rentals",
    tie_breakers=("vehicle_type",),
    limit=1,
)
TOP_USERS = TopNQuery(
    name="top_users",
    table="user_metrics",
    labels=("user_id", "first_name", "last_name", "email"),
    measure="total_revenue",
    tie_breakers=("user_id", "first_name", "last_name", "email"),
    limit=10,
)
TOP_N_QUERIES = (TOP_LOCATION, TOP_VEHICLE_TYPE, TOP_USERS)

"""Reference SQL defining the expected result of each query.

Each package has one file per query in its ``sql`` folder. The statements run on DuckDB against
views named after the input tables, favour simplicity over scalability, and serve as the test
oracle for the Spark jobs. A statement may use the views in ``shared_views.sql``,
and may select from another statement by its quoted path, as in ``FROM "kpis/user_metrics"``.
``FROM "kpis/user_metrics of changes/rental_upsert"`` evaluates the first statement on the rentals
that the second returns.
"""

import re
from importlib.resources import files

ROOT = files("kerbline")
STATEMENT_REFERENCE_PATTERN = re.compile(r'"(\w+/\w+)(?: of (\w+/\w+))?"')


def list_sql_queries(package: str) -> list[str]:
    """List a package's queries that have reference SQL, excluding ``_name.sql`` fragments."""
    names = (
        file.name.removesuffix(".sql") for file in (ROOT / package / "sql").iterdir()
    )
    return sorted(name for name in names if not name.startswith("_"))


def load_query_sql(package: str, query: str) -> str:
    """Load a query's reference SQL as a self-contained statement."""
    return resolve_sql_dependencies(_read_sql(f"{package}/{query}"))


def resolve_sql_dependencies(statement: str) -> str:
    """Prepend the shared views to a statement and inline the statements it references."""
    views = (ROOT / "shared_views.sql").read_text()
    return f"{views}SELECT * FROM {_inline_references(statement)}"


def _read_sql(path: str) -> str:
    package, query = path.split("/")
    return (ROOT / package / "sql" / f"{query}.sql").read_text()


def _inline_references(statement: str) -> str:
    return f"(\n{STATEMENT_REFERENCE_PATTERN.sub(_expand_reference, statement)})"


def _expand_reference(reference: re.Match) -> str:
    path, rentals_path = reference.groups()
    if not rentals_path:
        return _inline_references(_read_sql(path))
    statement = resolve_sql_dependencies(_read_sql(path))
    return f"""(
        WITH chosen_rentals AS {_inline_references(_read_sql(rentals_path))}
        FROM (WITH rental_transactions AS (FROM chosen_rentals) FROM ({statement}))
    )"""

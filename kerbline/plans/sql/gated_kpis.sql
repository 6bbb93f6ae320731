WITH runs AS (
    SELECT max_rejected_percent, rejected_rows,
        100 * rejected_rows <= max_rejected_percent * total_rows AS passed
    FROM (VALUES (1), (30)) limits(max_rejected_percent), (
        SELECT count(*) AS total_rows,
            count(*) - (SELECT count(*) FROM "plans/_accepted_rentals") AS rejected_rows
        FROM facts
    )
)
SELECT
    max_rejected_percent,
    table_name,
    passed,
    rejected_rows,
    CASE WHEN passed THEN row_count END AS row_count,
    CASE WHEN passed THEN total_revenue END AS total_revenue
FROM runs, "plans/_control_totals of plans/_accepted_rentals"

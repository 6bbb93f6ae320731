SELECT
    coalesce(earlier.table_name, later.table_name) AS table_name,
    coalesce(earlier.group_key, later.group_key) AS group_key,
    CASE
        WHEN earlier.table_name IS NULL THEN 'added'
        WHEN later.table_name IS NULL THEN 'removed'
        ELSE 'restated'
    END AS change,
    earlier.transactions AS old_transactions,
    later.transactions AS new_transactions,
    earlier.revenue AS old_revenue,
    later.revenue AS new_revenue
FROM "plans/_published_figures" earlier
FULL JOIN "plans/_published_figures of changes/rental_upsert" later
    ON earlier.table_name = later.table_name
    AND earlier.group_key IS NOT DISTINCT FROM later.group_key
WHERE earlier.transactions IS DISTINCT FROM later.transactions
    OR (earlier.revenue IS NULL) <> (later.revenue IS NULL)
    OR abs(earlier.revenue - later.revenue) > 0.005

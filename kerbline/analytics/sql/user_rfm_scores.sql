WITH customers AS (
    SELECT
        user_id,
        (max(max(start_day)) OVER () - max(start_day))::INT AS recency_days,
        count(*) AS frequency,
        coalesce(sum(exact_amount)::DOUBLE, 0)
            + coalesce(sum(amount) FILTER (exact_amount IS NULL), 0) AS monetary
    FROM facts
    WHERE user_id IS NOT NULL AND started IS NOT NULL
    GROUP BY user_id
),
worse AS (
    SELECT
        *,
        count(*) OVER () AS everyone,
        rank() OVER (ORDER BY recency_days DESC) - 1 AS less_recent,
        rank() OVER (ORDER BY frequency) - 1 AS less_frequent,
        rank() OVER (ORDER BY monetary) - 1 AS spent_less
    FROM customers
)
SELECT
    user_id,
    recency_days,
    frequency,
    monetary,
    (1 + 5 * less_recent // everyone)::INT AS recency_score,
    (1 + 5 * less_frequent // everyone)::INT AS frequency_score,
    (1 + 5 * spent_less // everyone)::INT AS monetary_score
FROM worse

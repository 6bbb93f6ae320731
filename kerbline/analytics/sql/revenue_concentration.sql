WITH payers AS (
    SELECT sum(amount) AS spending
    FROM facts
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING round(sum(amount), 2) > 0
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY spending DESC) AS place, count(*) OVER () AS everyone
    FROM payers
),
percents AS (
    SELECT
        ((100 * place + everyone - 1) // everyone)::INT AS top_percent,
        count(*) AS users,
        sum(spending) AS revenue,
        min(spending) AS min_spending
    FROM placed
    GROUP BY top_percent
)
SELECT *, sum(revenue) OVER (ORDER BY top_percent) / sum(revenue) OVER () AS cumulative_share
FROM percents

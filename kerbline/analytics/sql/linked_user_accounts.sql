WITH RECURSIVE details AS (
    SELECT user_id, 'email' AS kind, trim(email, ' ') AS detail
    FROM users
    WHERE contains(email, '@')
    UNION ALL
    SELECT user_id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g')
    FROM users
    WHERE regexp_matches(phone_number, '[1-9]')
    UNION ALL
    SELECT user_id, 'licence', nullif(trim(driver_license_number, ' '), '') FROM users
),
stars AS (
    SELECT
        user_id,
        min(user_id) OVER (
            PARTITION BY kind,
                translate(detail, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ) AS hub
    FROM details
    WHERE user_id IS NOT NULL AND detail IS NOT NULL
),
links AS (
    SELECT user_id AS here, hub AS there FROM stars UNION SELECT hub, user_id FROM stars
),
-- Only an account without a smaller neighbour can be the smallest of its customer.
reached AS (
    SELECT DISTINCT user_id, user_id AS origin
    FROM users
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = user_id AND there > origin
),
members AS (
    SELECT user_id, min(origin) AS customer_id FROM reached GROUP BY user_id
)
SELECT
    user_id,
    customer_id,
    count(*) OVER (PARTITION BY customer_id) AS accounts,
    coalesce(sum(revenue) OVER (PARTITION BY customer_id), 0) AS customer_revenue
FROM members
LEFT JOIN (SELECT user_id, sum(amount) AS revenue FROM facts GROUP BY user_id) USING (user_id)

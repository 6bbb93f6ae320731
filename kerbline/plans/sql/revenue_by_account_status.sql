SELECT
    is_active,
    count(*) AS account_rows,
    sum(accounts.total_transactions)::BIGINT AS total_transactions,
    sum(accounts.total_revenue) AS total_revenue,
    CASE WHEN round(overall.total_revenue, 2) <> 0
        THEN sum(accounts.total_revenue) / overall.total_revenue END AS revenue_share
FROM "kpis/user_metrics" accounts, "kpis/avg_transaction_value" overall
GROUP BY is_active, overall.total_revenue

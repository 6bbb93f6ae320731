SELECT 'daily_transactions_revenue' AS table_name, count(*) AS row_count
FROM "kpis/daily_transactions_revenue"
UNION ALL SELECT 'daily_kpi_wide', count(*) FROM "kpis/daily_kpi_wide"
UNION ALL SELECT 'user_spend_duration', count(*) FROM "kpis/user_spend_duration"
UNION ALL SELECT 'user_spending_extremes', count(*) FROM "kpis/user_spending_extremes"

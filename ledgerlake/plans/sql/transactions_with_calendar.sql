SELECT f.*, c.day_of_week, c.month, c.quarter, c.year
FROM fact_transactions f
LEFT JOIN dim_date c ON CAST(f.transaction_timestamp AS DATE) = c.full_date

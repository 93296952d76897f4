-- Customers and metric columns (all columns but the two keys) of churn_snapshot.
SELECT COUNT(*) AS n_customers, 9 AS n_columns FROM churn_snapshot

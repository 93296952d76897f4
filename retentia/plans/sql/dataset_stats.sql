-- Profile of every churn_snapshot column after the two keys; is_churn as 1.0 and 0.0.
WITH long_values AS (
    SELECT 'count_add_to_cart' AS metric_name, count_add_to_cart AS value FROM churn_snapshot
    UNION ALL
    SELECT 'count_comment' AS metric_name, count_comment AS value FROM churn_snapshot
    UNION ALL
    SELECT 'count_like' AS metric_name, count_like AS value FROM churn_snapshot
    UNION ALL
    SELECT 'count_login' AS metric_name, count_login AS value FROM churn_snapshot
    UNION ALL
    SELECT 'count_purchase' AS metric_name, count_purchase AS value FROM churn_snapshot
    UNION ALL
    SELECT 'count_search' AS metric_name, count_search AS value FROM churn_snapshot
    UNION ALL
    SELECT 'count_share' AS metric_name, count_share AS value FROM churn_snapshot
    UNION ALL
    SELECT 'count_view_item' AS metric_name, count_view_item AS value FROM churn_snapshot
    UNION ALL
    SELECT 'is_churn' AS metric_name, is_churn::DOUBLE AS value FROM churn_snapshot
)
SELECT metric_name,
       COUNT(value) AS count,
       100.0 * COUNT(*) FILTER (WHERE value IS NULL OR value <> 0) / COUNT(*) AS nonzero,
       AVG(value) AS mean,
       stddev_samp(value) AS std,
       CASE WHEN COUNT(value) < 3 THEN NULL WHEN MIN(value) = MAX(value) THEN 0.0 ELSE skewness(value) END AS skew,
       MIN(value) AS min,
       quantile_cont(value, 0.01) AS "1pct",
       quantile_cont(value, 0.25) AS "25pct",
       quantile_cont(value, 0.5) AS "50pct",
       quantile_cont(value, 0.75) AS "75pct",
       quantile_cont(value, 0.99) AS "99pct",
       MAX(value) AS max
FROM long_values GROUP BY metric_name

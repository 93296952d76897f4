-- Profile of the current customer dataset built from the stored metrics.
WITH latest AS (SELECT MAX(metric_time) AS t FROM metric_values),
active AS (
    SELECT DISTINCT account_id FROM action_log, latest WHERE event_time >= latest.t - INTERVAL 90 DAY
), long AS (
    SELECT v.account_id, v.metric_time, n.metric_name, v.metric_value::DOUBLE AS metric_value
    FROM metric_values v JOIN metric_names n ON n.metric_name_id = v.metric_name_id, latest
    WHERE v.metric_time = latest.t AND v.account_id IN (SELECT account_id FROM active)
), dataset AS (
    SELECT account_id,
           SUM(CASE WHEN metric_name = 'count_add_to_cart' THEN metric_value ELSE 0 END) AS count_add_to_cart,
           SUM(CASE WHEN metric_name = 'count_comment' THEN metric_value ELSE 0 END) AS count_comment,
           SUM(CASE WHEN metric_name = 'count_like' THEN metric_value ELSE 0 END) AS count_like,
           SUM(CASE WHEN metric_name = 'count_login' THEN metric_value ELSE 0 END) AS count_login,
           SUM(CASE WHEN metric_name = 'count_message_sent' THEN metric_value ELSE 0 END) AS count_message_sent,
           SUM(CASE WHEN metric_name = 'count_profile_edit' THEN metric_value ELSE 0 END) AS count_profile_edit,
           SUM(CASE WHEN metric_name = 'count_purchase' THEN metric_value ELSE 0 END) AS count_purchase,
           SUM(CASE WHEN metric_name = 'count_search' THEN metric_value ELSE 0 END) AS count_search,
           SUM(CASE WHEN metric_name = 'count_share' THEN metric_value ELSE 0 END) AS count_share,
           SUM(CASE WHEN metric_name = 'count_view_item' THEN metric_value ELSE 0 END) AS count_view_item
    FROM long GROUP BY account_id
), long_values AS (
    SELECT 'count_add_to_cart' AS metric_name, count_add_to_cart AS value FROM dataset
    UNION ALL
    SELECT 'count_comment' AS metric_name, count_comment AS value FROM dataset
    UNION ALL
    SELECT 'count_like' AS metric_name, count_like AS value FROM dataset
    UNION ALL
    SELECT 'count_login' AS metric_name, count_login AS value FROM dataset
    UNION ALL
    SELECT 'count_message_sent' AS metric_name, count_message_sent AS value FROM dataset
    UNION ALL
    SELECT 'count_profile_edit' AS metric_name, count_profile_edit AS value FROM dataset
    UNION ALL
    SELECT 'count_purchase' AS metric_name, count_purchase AS value FROM dataset
    UNION ALL
    SELECT 'count_search' AS metric_name, count_search AS value FROM dataset
    UNION ALL
    SELECT 'count_share' AS metric_name, count_share AS value FROM dataset
    UNION ALL
    SELECT 'count_view_item' AS metric_name, count_view_item AS value FROM dataset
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
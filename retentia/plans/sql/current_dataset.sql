-- One row per active account at the latest time, one column per metric (conditional sums), 0 when absent.
WITH latest AS (SELECT MAX(metric_time) AS t FROM metric_values),
active AS (
    SELECT DISTINCT account_id FROM action_log, latest WHERE event_time >= latest.t - INTERVAL 90 DAY
), long AS (
    SELECT v.account_id, v.metric_time, n.metric_name, v.metric_value::DOUBLE AS metric_value
    FROM metric_values v JOIN metric_names n ON n.metric_name_id = v.metric_name_id, latest
    WHERE v.metric_time = latest.t AND v.account_id IN (SELECT account_id FROM active)
)
SELECT account_id, MAX(metric_time) AS last_metric_time,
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

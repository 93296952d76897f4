-- Stored against recomputed weekly count metrics on the dates where a metric has stored rows.
WITH grid AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-31', INTERVAL 7 DAY)) AS metric_time
), audited AS (
    SELECT n.metric_name_id, n.metric_name, t.event_type_id
    FROM metric_names n JOIN action_types t ON n.metric_name = 'count_' || t.event_type_name
), stored AS (
    SELECT v.account_id, v.metric_time, a.metric_name, v.metric_value::DOUBLE AS stored_value
    FROM metric_values v JOIN audited a ON a.metric_name_id = v.metric_name_id
    WHERE v.metric_time IN (SELECT metric_time FROM grid)
), dates AS (
    SELECT DISTINCT metric_name, metric_time FROM stored
), recomputed AS (
    SELECT l.account_id, d.metric_time, d.metric_name, COUNT(*)::DOUBLE AS recomputed_value
    FROM dates d JOIN audited a ON a.metric_name = d.metric_name
    JOIN action_log l ON l.event_type_id = a.event_type_id
     AND l.event_time >= d.metric_time - INTERVAL 28 DAY AND l.event_time < d.metric_time
    GROUP BY 1, 2, 3
)
SELECT COALESCE(s.account_id, r.account_id) AS account_id,
       COALESCE(s.metric_time, r.metric_time) AS metric_time,
       COALESCE(s.metric_name, r.metric_name) AS metric_name,
       s.stored_value, r.recomputed_value,
       CASE WHEN s.stored_value IS NOT NULL AND r.recomputed_value IS NOT NULL AND s.stored_value = r.recomputed_value THEN 'same'
            WHEN s.stored_value IS NOT NULL AND r.recomputed_value IS NOT NULL THEN 'changed'
            WHEN r.recomputed_value IS NOT NULL THEN 'missing'
            ELSE 'extra' END AS status
FROM stored s FULL OUTER JOIN recomputed r
  ON s.account_id = r.account_id AND s.metric_time = r.metric_time AND s.metric_name = r.metric_name

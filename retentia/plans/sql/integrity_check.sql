-- Key, null and dictionary violation counts of the stored tables.
SELECT 'action_log' AS table_name, 'duplicate_key' AS rule,
       (SELECT COUNT(*) FROM action_log WHERE account_id IS NOT NULL AND event_time IS NOT NULL AND event_type_id IS NOT NULL)
     - (SELECT COUNT(*) FROM (SELECT DISTINCT account_id, event_time, event_type_id FROM action_log
                              WHERE account_id IS NOT NULL AND event_time IS NOT NULL AND event_type_id IS NOT NULL)) AS n_violation
UNION ALL
SELECT 'action_log', 'null_required',
       (SELECT COUNT(*) FROM action_log WHERE account_id IS NULL OR event_time IS NULL OR event_type_id IS NULL)
UNION ALL
SELECT 'action_log', 'unknown_id',
       (SELECT COUNT(*) FROM action_log l WHERE l.event_type_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM action_types t WHERE t.event_type_id = l.event_type_id))
UNION ALL
SELECT 'metric_values', 'duplicate_key',
       (SELECT COUNT(*) FROM metric_values WHERE account_id IS NOT NULL AND metric_time IS NOT NULL AND metric_name_id IS NOT NULL)
     - (SELECT COUNT(*) FROM (SELECT DISTINCT account_id, metric_time, metric_name_id FROM metric_values
                              WHERE account_id IS NOT NULL AND metric_time IS NOT NULL AND metric_name_id IS NOT NULL))
UNION ALL
SELECT 'metric_values', 'null_required',
       (SELECT COUNT(*) FROM metric_values
        WHERE account_id IS NULL OR metric_time IS NULL OR metric_name_id IS NULL OR metric_value IS NULL)
UNION ALL
SELECT 'metric_values', 'unknown_id',
       (SELECT COUNT(*) FROM metric_values v WHERE v.metric_name_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM metric_names n WHERE n.metric_name_id = v.metric_name_id))
UNION ALL
SELECT 'action_types', 'duplicate_id',
       (SELECT COUNT(event_type_id) - COUNT(DISTINCT event_type_id) FROM action_types)
UNION ALL
SELECT 'action_types', 'duplicate_name',
       (SELECT COUNT(event_type_name) - COUNT(DISTINCT event_type_name) FROM action_types)
UNION ALL
SELECT 'action_types', 'null_required',
       (SELECT COUNT(*) FROM action_types WHERE event_type_id IS NULL OR event_type_name IS NULL)
UNION ALL
SELECT 'metric_names', 'duplicate_id',
       (SELECT COUNT(metric_name_id) - COUNT(DISTINCT metric_name_id) FROM metric_names)
UNION ALL
SELECT 'metric_names', 'duplicate_name',
       (SELECT COUNT(metric_name) - COUNT(DISTINCT metric_name) FROM metric_names)
UNION ALL
SELECT 'metric_names', 'null_required',
       (SELECT COUNT(*) FROM metric_names WHERE metric_name_id IS NULL OR metric_name IS NULL)

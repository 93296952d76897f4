-- The type dictionary after registering new non-empty raw names, ids after the largest stored id in name order.
WITH fresh AS (
    SELECT DISTINCT event_type AS name FROM raw_actions
    WHERE event_type IS NOT NULL AND event_type <> ''
      AND event_type NOT IN (SELECT event_type_name FROM action_types WHERE event_type_name IS NOT NULL)
)
SELECT event_type_id, event_type_name, FALSE AS is_new FROM action_types
UNION ALL
SELECT (SELECT COALESCE(MAX(event_type_id), 0) FROM action_types) + ROW_NUMBER() OVER (ORDER BY name),
       name, TRUE
FROM fresh

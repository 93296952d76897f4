-- First arrival per (account, time, type name).
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(event_time,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?')
                THEN TRY_CAST(event_time AS TIMESTAMP) END AS parsed
    FROM raw_actions
), checked AS (
    SELECT *,
           CASE WHEN account_id IS NULL OR account_id = '' THEN 'missing_account'
                WHEN event_type IS NULL OR event_type = '' THEN 'missing_type'
                WHEN parsed IS NULL THEN 'bad_time' END AS reason
    FROM typed
), valid AS (
    SELECT source_file, line_no, account_id, parsed AS event_time, event_type AS event_type_name,
           CASE WHEN product_id = '' OR product_id = 'nan' THEN NULL ELSE product_id END AS product_id,
           CASE WHEN additional_data = '' THEN NULL ELSE additional_data END AS additional_data
    FROM checked WHERE reason IS NULL
), winners AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, event_time, event_type_name
                                     ORDER BY source_file, line_no) AS rn
        FROM valid) WHERE rn = 1
), stored AS (
    SELECT l.account_id, l.event_time, t.event_type_name
    FROM action_log l JOIN action_types t ON t.event_type_id = l.event_type_id
), added AS (
    SELECT w.* FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.account_id = w.account_id
                      AND s.event_time = w.event_time AND s.event_type_name = w.event_type_name)
)
SELECT account_id, event_time, event_type_name, product_id, additional_data, source_file, line_no FROM winners

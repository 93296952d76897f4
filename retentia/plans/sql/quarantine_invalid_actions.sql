-- Delivered rows that cannot be loaded, with the first failed check.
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
)
SELECT source_file, line_no, reason, account_id, event_time, event_type FROM checked WHERE reason IS NOT NULL

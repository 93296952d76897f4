-- Registered metric names in id order.
SELECT (ROW_NUMBER() OVER (ORDER BY metric_name_id))::INTEGER AS rank, metric_name FROM metric_names

-- Newest metric time over all stored metrics.
SELECT MAX(metric_time) AS latest_metric_time FROM metric_values

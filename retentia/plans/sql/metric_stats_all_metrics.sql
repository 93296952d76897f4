-- Weekly statistics of every registered metric.
WITH weeks AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2023-07-05', TIMESTAMP '2023-12-31', INTERVAL 7 DAY)) AS calc_date
), names AS (SELECT DISTINCT metric_name FROM metric_names), rows_ AS (
    SELECT n.metric_name, v.metric_time, v.metric_value::DOUBLE AS value FROM metric_values v
    JOIN metric_names n ON n.metric_name_id = v.metric_name_id
)
SELECT nm.metric_name, w.calc_date, AVG(r.value) AS avg, COUNT(r.value) AS n_calc, MIN(r.value) AS min, MAX(r.value) AS max
FROM names nm CROSS JOIN weeks w
LEFT JOIN rows_ r ON r.metric_name = nm.metric_name AND r.metric_time = w.calc_date
GROUP BY nm.metric_name, w.calc_date

-- Weekly statistics of count_login on the dates 2023-07-05 + 7k, empty weeks included.
WITH weeks AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2023-07-05', TIMESTAMP '2023-12-31', INTERVAL 7 DAY)) AS calc_date
), rows_ AS (
    SELECT v.metric_time, v.metric_value::DOUBLE AS value FROM metric_values v
    JOIN metric_names n ON n.metric_name_id = v.metric_name_id WHERE n.metric_name = 'count_login'
), trend AS (
    SELECT w.calc_date, AVG(r.value) AS avg, COUNT(r.value) AS n_calc, MIN(r.value) AS min, MAX(r.value) AS max
    FROM weeks w LEFT JOIN rows_ r ON r.metric_time = w.calc_date
    GROUP BY w.calc_date
)
SELECT calc_date, avg, n_calc, min, max FROM trend

-- Earliest and latest stored event time.
SELECT MIN(event_time) AS min_event_time, MAX(event_time) AS max_event_time FROM action_log

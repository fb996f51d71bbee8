-- The latest entry of every numbered round that is not a test.
SELECT *
FROM event_schedule
WHERE NOT coalesce(is_testing, false) AND round_number IS NOT NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY series_id, season, round_number)

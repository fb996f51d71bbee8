-- The race and sprint of every completed round, with their rows in bronze and in the feed.
-- uses: completed_schedule, bronze_inventory
WITH delivered AS (
    SELECT series_id, season, round_number, session_type, count(*) AS laps
    FROM feed_laps
    GROUP BY ALL
)
SELECT series_id, season, round_number, session_type, due.event_name, ingest_priority,
       coalesce(row_count, 0) AS stored_rows, coalesce(laps, 0) AS feed_rows
FROM (SELECT *, unnest(['R', 'S']) AS session_type FROM completed_schedule) AS due
LEFT JOIN bronze_inventory USING (series_id, season, round_number, session_type)
LEFT JOIN delivered USING (series_id, season, round_number, session_type)

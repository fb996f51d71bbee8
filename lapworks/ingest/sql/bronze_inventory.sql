-- The sessions stored in bronze.
-- uses: stored_laps, instants
SELECT series_id, season, round_number, session_type, count(*) AS row_count,
       first(event_name ORDER BY lap_seq) AS event_name, max(instant) AS last_ingested_at,
       printf('series=%d/season=%d/round=%02d/%slaps.parquet', series_id, season, round_number,
              if(session_type = 'S', 'sprint_', '')) AS object_path
FROM stored_laps LEFT JOIN instants ON text = ingested_at_utc
GROUP BY series_id, season, round_number, session_type

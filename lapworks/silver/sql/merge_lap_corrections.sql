-- The cleaned laps after the feed's new and corrected ones are merged in.
-- uses: lap_versions
WITH laps AS (
    SELECT series_id, season, round_number, session_type, driver_number, lap_number,
           first(struct_pack(driver, team, session_time, lap_time, track_position))
               FILTER (origin = 'bronze' AND is_first) AS stored,
           first(struct_pack(driver, team, session_time, lap_time, track_position))
               FILTER (origin = 'feed' AND is_latest) AS fed
    FROM lap_versions
    GROUP BY ALL
)
SELECT * EXCLUDE (stored, fed), unnest(coalesce(fed, stored)),
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN fed IS NOT NULL AND fed IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM laps

-- Where continuous ingest sends each session of the feed.
-- uses: candidates
SELECT series_id, season, round_number, session_type,
       CASE WHEN stored_rows IS NULL THEN 'held' WHEN stored_rows > 0 THEN 'skipped'
            ELSE 'stored' END AS route,
       count(*) AS row_count, count(*) FILTER (coalesce(stored_rows, 0) = 0) AS written_rows,
       event_name
FROM feed_laps LEFT JOIN candidates USING (series_id, season, round_number, session_type)
GROUP BY ALL

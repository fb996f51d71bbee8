-- The state of every completed race and sprint after all missing ones are ingested.
-- uses: candidates
SELECT series_id, season, round_number, session_type, event_name,
       CASE WHEN stored_rows > 0 THEN 'already_stored'
            WHEN feed_rows > 0 THEN 'ingested' ELSE 'no_data' END AS outcome,
       if(stored_rows > 0, stored_rows, feed_rows) AS row_count
FROM candidates

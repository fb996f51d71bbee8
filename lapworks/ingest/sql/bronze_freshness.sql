-- How far each championship's stored races lag its calendar.
-- uses: completed_schedule, bronze_inventory
SELECT series_id, season, count(*) AS completed_rounds,
       count(*) - count(row_count) AS missing_races,
       min(if(row_count IS NULL, event_ts, NULL)) AS missing_since,
       median(epoch(last_ingested_at - event_ts) / 3600) AS median_delay_h,
       max(epoch(last_ingested_at - event_ts) / 3600) AS max_delay_h
FROM completed_schedule
LEFT JOIN (FROM bronze_inventory WHERE session_type = 'R') USING (series_id, season, round_number)
GROUP BY ALL

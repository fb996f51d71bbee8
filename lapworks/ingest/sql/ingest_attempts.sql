-- The manifest of a run without fallback, but for its free wording and its paths.
-- uses: candidates
SELECT series_id, season, round_number, session_type, event_name, feed_rows AS rows_written,
       if(feed_rows > 0, 'success', 'failed') AS outcome,
       '2026-09-01T00:00:00+00:00' AS ingested_at_utc
FROM candidates
WHERE stored_rows = 0
QUALIFY round_number = max(round_number) OVER (PARTITION BY series_id, season, session_type)

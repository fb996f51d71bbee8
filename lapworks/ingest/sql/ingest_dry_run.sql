-- The round that each ingest setting would choose.
-- uses: candidates
WITH settings AS (
    SELECT *, unnest([true, false]) AS with_fallback
    FROM (SELECT *, unnest(['skip', 'no_skip', 'force']) AS run_mode FROM candidates)
), chosen AS (
    SELECT series_id, season, session_type, run_mode, with_fallback,
           max(round_number) FILTER (
               (run_mode <> 'skip' OR stored_rows = 0)
               AND (run_mode <> 'force' OR ingest_priority = 1)
               AND (NOT with_fallback OR feed_rows > 0)) AS round_number
    FROM settings
    GROUP BY ALL
)
SELECT chosen.*, coalesce(feed_rows, 0) AS feed_rows, coalesce(stored_rows, 0) > 0 AS overwrites
FROM chosen LEFT JOIN candidates USING (series_id, season, round_number, session_type)

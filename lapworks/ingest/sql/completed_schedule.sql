-- The rounds that have taken place by the run time.
-- uses: calendar, instants
SELECT series_id, season, round_number, event_name, event_location, instant AS event_ts,
       rank() OVER (PARTITION BY series_id, season ORDER BY round_number DESC) AS ingest_priority
FROM calendar JOIN instants ON text = event_date
WHERE instant <= TIMESTAMP '2026-09-01'

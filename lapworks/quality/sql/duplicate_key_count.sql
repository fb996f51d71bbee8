-- The surplus bronze rows of each championship under four keys.
-- uses: raw_values, typed_laps
WITH raw AS (SELECT * EXCLUDE (lap_seq) FROM raw_values), cleaned AS (
    SELECT raw.series_id, raw.season,
           count(*) - count(DISTINCT (raw.round_number, raw.lap_number, typed.driver,
                                      typed.session_type)) AS surplus_cleaned
    FROM raw_values AS raw JOIN typed_laps AS typed USING (lap_seq)
    WHERE origin = 'bronze'
    GROUP BY ALL
)
SELECT series_id, season, count(*) AS row_count,
       count(*) - count(DISTINCT (round_number, driver, lap_number)) AS surplus_by_round,
       count(*) - count(DISTINCT (round_number, driver, lap_number, session_type))
           AS surplus_by_session,
       surplus_cleaned, count(*) - count(DISTINCT raw) AS exact_copies
FROM raw JOIN cleaned USING (series_id, season)
GROUP BY ALL

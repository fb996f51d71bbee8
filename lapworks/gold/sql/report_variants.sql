-- The three classic reports, which differ in the laps they take and the type they give them.
-- uses: clean_silver
WITH laps AS (
    SELECT 'standard' AS variant, *
    FROM (SELECT * REPLACE (if(session_type = 'S', 'S', 'R') AS session_type) FROM clean_silver)
    QUALIFY lap_seq = min(lap_seq) OVER (
        PARTITION BY series_id, season, round_number, session_type, driver, lap_number)
    UNION ALL
    SELECT 'stored', * REPLACE (coalesce(session_type, 'NONE') AS session_type) FROM clean_silver
    UNION ALL
    SELECT 'pooled', * REPLACE ('R' AS session_type) FROM clean_silver
), last_laps AS (
    SELECT variant, series_id, season, round_number, session_type, driver_number, driver, team,
           event_name, lap_number, session_time, track_position, false AS is_stub,
           min(lap_time) OVER car AS best
    FROM laps
    WINDOW car AS (
        PARTITION BY variant, series_id, season, round_number, session_type, driver_number)
    QUALIFY row_number() OVER (car ORDER BY session_time DESC NULLS LAST, lap_seq) = 1
), sessions AS (
    SELECT variant, series_id, season, round_number, session_type,
           first(event_name ORDER BY driver_number) AS session_event,
           first(driver_number ORDER BY best, driver_number) FILTER (best IS NOT NULL) AS fastest
    FROM last_laps
    GROUP BY ALL
), absent AS (
    SELECT variant, series_id, season, sessions.round_number, session_type,
           driver_number, driver, team
    FROM sessions JOIN laps USING (variant, series_id, season, session_type)
    EXCEPT
    SELECT variant, series_id, season, round_number, session_type, driver_number, driver, team
    FROM last_laps
), lines AS (
    SELECT *, coalesce(TRY_CAST(trunc(track_position) AS BIGINT), 100) AS place,
           min(best) OVER (PARTITION BY variant, series_id, season, round_number, session_type,
                                        driver_number) AS personal_best
    FROM (FROM last_laps UNION ALL BY NAME SELECT *, true AS is_stub FROM absent)
    JOIN sessions USING (variant, series_id, season, round_number, session_type)
)
SELECT variant, series_id, season, round_number, session_type,
       row_number() OVER (
           PARTITION BY variant, series_id, season, round_number, session_type
           ORDER BY place, session_time DESC NULLS LAST, is_stub, driver_number, team, driver
       ) AS row_order,
       if(is_stub, session_event, event_name) AS event_name, driver_number, driver, team,
       if(is_stub AND variant <> 'pooled', 0, lap_number) AS lap_number, session_time,
       CASE WHEN place <> 100 THEN place::VARCHAR
            WHEN personal_best IS NULL THEN 'DNS' ELSE 'DNF' END AS position_text,
       coalesce(CASE WHEN place BETWEEN 1 AND 10 THEN if(
           session_type = 'R', [25, 18, 15, 12, 10, 8, 6, 4, 2, 1], [8, 7, 6, 5, 4, 3, 2, 1]
       )[place] END, 0)::BIGINT AS points,
       personal_best, coalesce(driver_number = fastest, false) AS is_fastest_lap
FROM lines

-- Each car's time in every gear, from each sample to the next within two seconds.
-- uses: samples
WITH geared AS (
    SELECT *, dense_rank() OVER (
        ORDER BY series_id, season, round_number, session_type, driver_number) AS car
    FROM samples
    WHERE gear IS NOT NULL
), gears AS (
    SELECT now.series_id, now.season, now.round_number, now.session_type, now.driver_number,
           now.gear, sum(later.session_time - now.session_time)::BIGINT AS time_in_gear,
           count(*) FILTER (later.gear > now.gear) AS upshifts,
           count(*) FILTER (later.gear < now.gear) AS downshifts, now.car
    FROM geared AS now
    ASOF JOIN geared AS later ON later.car = now.car AND now.session_time < later.session_time
    WHERE later.session_time::HUGEINT - now.session_time <= 2e9
    GROUP BY ALL
)
SELECT * EXCLUDE (car), time_in_gear / sum(time_in_gear) OVER (PARTITION BY car) AS time_share
FROM gears

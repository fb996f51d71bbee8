-- Each car's latest official result.
-- NaN is tested through text, or DuckDB would trust Parquet statistics that leave it out.
SELECT * REPLACE (
           if(isnan(finish_position::VARCHAR::DOUBLE), NULL, finish_position) AS finish_position),
       TRY_CAST(trunc(finish_position) AS BIGINT) AS official_place
FROM (SELECT DISTINCT * FROM session_results)
QUALIFY result_id = max(result_id) OVER (
    PARTITION BY series_id, season, round_number, session_type, driver_number)

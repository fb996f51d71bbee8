-- Which championships pass when one unusable lap fails a whole season.
-- uses: typed_laps
SELECT series_id, season, count(*) AS bronze_rows,
       count(*) FILTER (is_first_delivery) AS kept_rows,
       count(*) FILTER (is_first_delivery AND NOT is_usable) AS bad_rows,
       min(lap_seq) FILTER (is_first_delivery AND NOT is_usable) AS first_bad_seq,
       if(bad_rows > 0, 'failed', 'written') AS outcome,
       if(bad_rows > 0, 0, kept_rows) AS silver_rows
FROM typed_laps
WHERE origin = 'bronze'
GROUP BY series_id, season

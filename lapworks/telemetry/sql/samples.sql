-- The distinct samples, with NaN as null and their wall time in UTC.
-- NaN is tested through text, or DuckDB would trust Parquet statistics that leave it out.
SELECT DISTINCT * REPLACE (
    if(isnan(speed::VARCHAR::DOUBLE), NULL, speed) AS speed,
    if(isnan(throttle::VARCHAR::DOUBLE), NULL, throttle) AS throttle,
    make_timestamp(epoch_us(sampled_at)) AS sampled_at)
FROM car_samples

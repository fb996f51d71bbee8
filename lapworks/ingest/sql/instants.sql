-- Every time that the tables hold as text, read as ISO 8601 and given in UTC.
-- uses: white_space
WITH texts AS (
    SELECT event_date AS text FROM event_schedule
    UNION SELECT ingested_at_utc FROM bronze_laps
    UNION SELECT ingested_at_utc FROM ingest_log
), parts AS (
    SELECT text, unnest(regexp_extract(
        bare,
        '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::(\d\d)(?::(\d\d)(\.\d+)?)?)?'
            || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?$',
        ['day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zone_hh', 'zone_mm']))
    FROM (SELECT text, trim(text, (FROM white_space)) AS bare FROM texts)
)
SELECT text,
       TRY_CAST(day || ' ' || lpad(hh, 2, '0') || ':' || lpad(mm, 2, '0') || ':'
                || lpad(ss, 2, '0') || fraction[:7] AS TIMESTAMP)
       - to_minutes(if(sign = '-', -1, 1) * (('0' || zone_hh)::INT * 60 + ('0' || zone_mm)::INT))
           AS instant
FROM parts

-- The classic report of every round taken as one race.
-- uses: report_variants
SELECT * EXCLUDE (variant, session_type, is_fastest_lap)
FROM report_variants
WHERE variant = 'pooled'

-- The classic report of every stored session type.
-- uses: report_variants
SELECT * EXCLUDE (variant, session_time) FROM report_variants WHERE variant = 'stored'

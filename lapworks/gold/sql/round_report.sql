-- The classic report of every race and sprint.
-- uses: report_variants
SELECT * EXCLUDE (variant, session_time) FROM report_variants WHERE variant = 'standard'

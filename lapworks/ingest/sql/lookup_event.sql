-- Each championship's first event whose name or place contains a search term.
-- uses: calendar
SELECT search_term, series_id, season, round_number, event_name, event_location,
       count(*) OVER matches AS match_count
FROM (SELECT *, unnest(['Velmorath', 'PARK', 'CÔTE']) AS search_term FROM calendar)
WHERE contains(lower(event_name), lower(search_term))
   OR contains(lower(event_location), lower(search_term))
WINDOW matches AS (PARTITION BY search_term, series_id, season)
QUALIFY round_number = min(round_number) OVER matches

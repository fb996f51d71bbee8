-- One cleaned bronze row per car and lap.
-- uses: lap_versions
SELECT * FROM lap_versions WHERE origin = 'bronze' AND is_first

-- The live standings once every lap has arrived.
-- uses: corrected_standings
SELECT * FROM corrected_standings

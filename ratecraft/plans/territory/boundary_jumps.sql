WITH bands AS (
    SELECT sectors.area_band, sum(claim_count) AS claims, sum(exposure_years) AS exposure
    FROM sectors LEFT JOIN (FROM motor_policies WHERE exposure_years > 0) USING (postcode_sector) GROUP BY ALL
), relativities AS (
    SELECT area_band, claims / exposure / nullif(sum(claims) OVER () / sum(exposure) OVER (), 0) AS relativity
    FROM bands
), rated AS (
    FROM sectors JOIN relativities USING (area_band)
), borders AS (
    SELECT a.area_band AS band_a, b.area_band AS band_b, a.relativity AS relativity_a, b.relativity AS relativity_b,
           abs(a.relativity - b.relativity) AS jump, avg(jump) OVER () AS mean_jump, max(jump) OVER () AS max_jump
    FROM (SELECT *, grid_row + unnest([-1, 1, 0, 0]) AS next_row, grid_col + unnest([0, 0, -1, 1]) AS next_col
          FROM rated) a
    JOIN rated b ON b.grid_row = next_row AND b.grid_col = next_col AND a.area_band < b.area_band
)
SELECT band_a, band_b, count(*) AS n_borders, relativity_a, relativity_b, jump, mean_jump, max_jump
FROM borders GROUP BY ALL

WITH years AS (
    SELECT postcode_district, accident_year, sum(exposure_years) AS exposure, sum(claim_count) AS claims
    FROM motor_policies JOIN sectors USING (postcode_sector)
    WHERE exposure_years > 0
    GROUP BY ALL HAVING round(exposure, 9) > 0.5
), cells AS (
    SELECT 'frequency' AS measure, postcode_district, exposure AS w, claims / exposure AS x FROM years
), centred AS (
    SELECT *, sum(w * x) OVER district / sum(w) OVER district AS observed,
           sum(w * x) OVER book / sum(w) OVER book AS grand_mean
    FROM cells
    WINDOW book AS (PARTITION BY measure), district AS (PARTITION BY measure, postcode_district)
), districts AS (
    SELECT measure, postcode_district, observed, grand_mean, count(*) AS n_years, sum(w) AS weight,
           sum(w * (x - observed) ** 2) AS scatter
    FROM centred GROUP BY ALL
), noise AS (
    SELECT *, coalesce(sum(scatter) OVER book / nullif(sum(n_years - 1) OVER book, 0), 0) AS v
    FROM districts WINDOW book AS (PARTITION BY measure)
), structure AS (
    SELECT *, CASE WHEN count(*) OVER book = 1 THEN 0 ELSE greatest(0,
               (sum(weight * (observed - grand_mean) ** 2) OVER book - (count(*) OVER book - 1) * v)
               / (sum(weight) OVER book - sum(weight * weight) OVER book / sum(weight) OVER book)) END AS a
    FROM noise WINDOW book AS (PARTITION BY measure)
), credible AS (
    SELECT *, CASE WHEN a > 0 THEN weight / (weight + v / a) ELSE 0 END AS z,
           z * observed + (1 - z) * grand_mean AS estimate
    FROM structure
), bands AS (
    SELECT postcode_district, coalesce(min(area_band), 'Unknown') AS area_band FROM sectors GROUP BY ALL
)
SELECT postcode_district, area_band, weight AS exposure, estimate,
       sum(weight * estimate) OVER band / sum(weight) OVER band AS band_mean, estimate / nullif(band_mean, 0) AS ratio,
       CASE WHEN ratio > 1.15 THEN 'HIGH' WHEN ratio < 1 / 1.15 THEN 'LOW' ELSE 'OK' END AS flag
FROM credible JOIN bands USING (postcode_district) WINDOW band AS (PARTITION BY area_band)

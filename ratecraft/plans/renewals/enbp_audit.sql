SELECT DISTINCT offer_id, offer_price, enbp, if(enbp > 0, round(enbp - offer_price, 6), NULL) AS margin,
       margin >= -0.01 AS compliant, abs(margin) <= 0.01 AS at_ceiling,
       100 * if(margin > 0, 0, -margin) / enbp AS pct_above
FROM renewal_offers

SELECT a.postcode_sector, b.postcode_sector AS neighbour, a.grid_row = b.grid_row OR a.grid_col = b.grid_col AS is_rook,
       count(*) OVER (PARTITION BY a.postcode_sector)::INT AS n_neighbours
FROM (SELECT *, grid_row + unnest([-1, 0, 1]) AS near_row FROM sectors) a
JOIN sectors b ON b.grid_row = near_row AND abs(a.grid_col - b.grid_col) <= 1 AND a.postcode_sector <> b.postcode_sector

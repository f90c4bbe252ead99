-- Map rows that can be drawn.
SELECT * FROM world_areas WHERE pop_est > 0 AND name IS DISTINCT FROM 'Antarctica'

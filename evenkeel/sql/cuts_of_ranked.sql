-- The cuts of rows that have a level, its rank among the levels, and their number.
min(level) FILTER (rank * 100 >= size * 33) AS cut_low,
min(level) FILTER (rank * 100 >= size * 66) AS cut_high

-- The runs that land the raw lines, numbered from 1.
SELECT DISTINCT delivered_at, dense_rank() OVER (ORDER BY delivered_at) AS run FROM feed_lines

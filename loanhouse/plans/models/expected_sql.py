"""Expected results of the exact Markov model, as DuckDB SQL over views named after the source tables."""

from loanhouse.plans.snapshots.expected_sql import BUCKET_ROLL_RATES

BUCKET_DEFAULT_PROBABILITY = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT from_rating, to_rating,
           sum(pagares) / sum(sum(pagares)) OVER (PARTITION BY from_rating) AS chance
    FROM ({BUCKET_ROLL_RATES}) WHERE from_rating NOT IN ('E', 'CLOSED')
    GROUP BY from_rating, to_rating),
spread(calificacion, months, rating, share) AS (
    SELECT DISTINCT from_rating, 0, from_rating, 1::DOUBLE FROM moves
    UNION ALL
    SELECT calificacion, months + 1, coalesce(to_rating, rating), sum(share * coalesce(chance, 1))
    FROM spread LEFT JOIN moves ON from_rating = rating
    WHERE months < 24 GROUP BY ALL)
SELECT calificacion, months, sum(if(rating = 'E', share, 0)) AS p_default,
       sum(if(rating = 'CLOSED', share, 0)) AS p_closed
FROM spread WHERE months > 0 GROUP BY ALL"""

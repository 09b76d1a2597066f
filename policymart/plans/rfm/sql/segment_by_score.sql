-- Every possible score with its segment.
SELECT score::INT AS score,
    ['1. Bajo', '2. Medio', '3. Alto'][1 + (score >= 20)::INT + (score >= 27)::INT] AS rfm_segment
FROM range(6, 31) scores (score)

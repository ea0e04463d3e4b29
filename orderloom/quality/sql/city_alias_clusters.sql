-- Each city spelling with the most sampled one that it reaches through shared zip prefixes.
WITH RECURSIVE samples AS (
    SELECT state, zip_prefix, city, count(*) AS n FROM typed_points
    WHERE state <> '' AND zip_prefix <> '' AND city <> ''
    GROUP BY ALL
), spellings AS (
    SELECT state, city, sum(n)::BIGINT AS sample_count FROM samples GROUP BY ALL
), links AS (
    SELECT DISTINCT state, a.city AS other, b.city AS further
    FROM samples a JOIN samples b USING (state, zip_prefix)
), reach (state, city, other) AS (
    SELECT state, city, city FROM spellings
    UNION SELECT state, city, further FROM reach JOIN links USING (state, other)
)
SELECT r.state, r.city, max(s.sample_count) FILTER (r.city = r.other) AS sample_count,
    first(r.other ORDER BY s.sample_count DESC, r.other) AS standard_city, count(*) AS cluster_size
FROM reach r JOIN spellings s ON s.state = r.state AND s.city = r.other
GROUP BY r.state, r.city

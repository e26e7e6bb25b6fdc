"""Reference SQL (DuckDB dialect) for the queries on what sets a business apart."""

from __future__ import annotations

from revlake.plans.reference_sql import BUSINESS_CTE, LAKE_CTES, _with

_STARS = """
rated AS (
    SELECT business_id, count(*) AS reviews, sum(stars) AS s, count(stars) AS c
    FROM deduped WHERE business_id IS NOT NULL GROUP BY 1
)"""

# Ten words per business by reviews with the word times ln(businesses / businesses with the word).
BUSINESS_KEYWORDS_SQL = _with(LAKE_CTES, r"""
texts AS (SELECT business_id, text FROM deduped WHERE business_id IS NOT NULL AND text IS NOT NULL),
words AS (
    SELECT business_id, word, count(*) AS n FROM (
        SELECT business_id, unnest(list_distinct(regexp_extract_all(lower(text), '[\pL\pN]+'))) AS word FROM texts
    ) GROUP BY 1, 2
),
scored AS (
    SELECT business_id, word, n, n * ln((SELECT count(DISTINCT business_id) FROM texts) / b) AS score
    FROM words JOIN (SELECT word, count(*) AS b FROM words GROUP BY 1) USING (word)
    WHERE b < (SELECT count(DISTINCT business_id) FROM texts)
)""") + """
SELECT business_id, CAST(rank AS INTEGER) AS rank, word, n AS reviews_with_word, score FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY round(score, 9) DESC, word) AS rank FROM scored
) WHERE rank <= 10"""

# Ten open businesses per user, by similarity to those the user reviewed.
BUSINESS_RECOMMENDATIONS_SQL = _with(LAKE_CTES, BUSINESS_CTE, """
pairs AS (
    SELECT DISTINCT user_id, business_id FROM deduped WHERE user_id IS NOT NULL AND business_id IS NOT NULL
),
sizes AS (SELECT business_id, count(*) AS n FROM pairs GROUP BY 1),
shared AS (
    SELECT a.business_id AS one, b.business_id AS other, count(*) AS n
    FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY 1, 2
),
likeness AS (
    SELECT one, other, shared.n AS common, shared.n / (x.n + y.n - shared.n) AS similarity
    FROM shared JOIN sizes x ON x.business_id = one JOIN sizes y ON y.business_id = other
),
related AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY one ORDER BY similarity DESC, common DESC, other) AS place
        FROM likeness
    ) WHERE place <= 10
),
candidates AS (
    SELECT user_id, other AS business_id, sum(similarity) AS score, count(*) AS based_on
    FROM pairs JOIN related ON business_id = one
    WHERE other IN (SELECT business_id FROM business WHERE is_open = 1)
      AND (user_id, other) NOT IN (SELECT (user_id, business_id) FROM pairs)
    GROUP BY 1, 2
)""") + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, business_id, score, based_on FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, based_on DESC, business_id) AS rank
    FROM candidates
) WHERE rank <= 10"""

# Each placed business beside those of a shared category within three kilometres.
NEARBY_COMPETITORS_SQL = _with(LAKE_CTES, BUSINESS_CTE, _STARS, r"""
places AS (
    SELECT business_id, radians(latitude) AS lat, radians(longitude) AS lon,
           list_filter(list_transform(string_split(coalesce(categories, ''), ','),
                       lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')), lambda c: c <> '') AS kinds
    FROM business
    WHERE business_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
rivals AS (
    SELECT DISTINCT a.business_id, b.business_id AS other
    FROM places a JOIN places b ON a.business_id <> b.business_id
    WHERE list_has_any(a.kinds, b.kinds) AND 2 * 6371 * asin(least(1, sqrt(
        sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) <= 3
)""") + """
SELECT p.business_id, o.s / o.c AS avg_stars, count(r.other) AS competitors,
       count(*) FILTER (WHERE t.s / t.c > o.s / o.c + 1e-9) AS better_rated,
       avg(t.s / t.c) AS competitors_avg_stars
FROM (SELECT DISTINCT business_id FROM places) p
LEFT JOIN rated o ON o.business_id = p.business_id
LEFT JOIN rivals r ON r.business_id = p.business_id
LEFT JOIN rated t ON t.business_id = r.other
GROUP BY 1, 2"""

# Ratings per attribute and value; nested attributes are named outer.inner.
RATINGS_BY_ATTRIBUTE_SQL = _with(LAKE_CTES, BUSINESS_CTE, _STARS, r"""
fields AS (
    SELECT business_id, name AS attribute, json_extract(a, '$."' || name || '"') AS v FROM (
        SELECT json_extract_string(line, '$.business_id') AS business_id, json_extract(line, '$.attributes') AS a,
               unnest(json_keys(line, '$.attributes')) AS name
        FROM business_flags WHERE json_type(line, '$.attributes') = 'OBJECT'
    )
    UNION ALL
    SELECT business_id, attribute || '.' || name, json_extract(v, '$."' || name || '"') FROM (
        SELECT *, unnest(json_keys(v)) AS name FROM fields WHERE json_type(v) = 'OBJECT'
    )
),
plain AS (
    SELECT business_id, attribute, json_type(v) AS kind,
           regexp_replace(json_extract_string(v, '$'), '^\s+|\s+$', '', 'g') AS t
    FROM fields WHERE business_id IS NOT NULL AND json_type(v) NOT IN ('OBJECT', 'ARRAY', 'NULL')
),
held AS (
    SELECT DISTINCT business_id, attribute, lower(CASE
        WHEN kind = 'VARCHAR' AND regexp_full_match(t, 'u?''.*''|u?".*"', 's') THEN regexp_replace(t, '^u?.|.$', '', 'gs')
        ELSE t END) AS value
    FROM plain
)""").replace("WITH", "WITH RECURSIVE", 1) + """
SELECT attribute, value, count(*) AS businesses, CAST(coalesce(sum(reviews), 0) AS BIGINT) AS reviews,
       sum(s) / sum(c) AS avg_stars
FROM held LEFT JOIN rated USING (business_id) WHERE value NOT IN ('', 'none') GROUP BY 1, 2"""

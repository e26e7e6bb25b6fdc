"""Reference SQL (DuckDB dialect) stating what several queries return.

Tests run these statements over the export tables, registered as views under
their table names, and compare the results with the Spark plans.  They are
written independently of the Spark code, straight from the rules each query
documents, so a shared misunderstanding is less likely than a shared bug.

The statements share CTEs that rebuild the lake: the bulk export (run 0)
plus, per landing-file name matching ``reviews_*.json*`` and absent from the
starting manifest, the first delivery (runs 1..60) without a malformed line.
"""

from __future__ import annotations

# Decimal text accepted by the lenient numeric casts.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Review date layouts with a valid clock.
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def _lenient_double(src: str, field: str) -> str:
    path = f"'$.{field}'"
    return (
        f"CASE WHEN json_type({src}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN CAST(json_extract({src}, {path}) AS DOUBLE) "
        f"WHEN json_type({src}, {path}) = 'VARCHAR' "
        f"AND regexp_matches(trim(json_extract_string({src}, {path})), '{_DECIMAL}') "
        f"THEN CAST(trim(json_extract_string({src}, {path})) AS DOUBLE) END"
    )


def _lenient_integral(src: str, field: str, type_name: str) -> str:
    return f"TRY_CAST(round_even({_lenient_double(src, field)}, 0) AS {type_name})"


def _review_columns(src: str) -> str:
    return f"""
        json_extract_string({src}, '$.review_id') AS review_id,
        json_extract_string({src}, '$.user_id') AS user_id,
        json_extract_string({src}, '$.business_id') AS business_id,
        {_lenient_double(src, 'stars')} AS stars,
        {_lenient_integral(src, 'useful', 'BIGINT')} AS useful,
        {_lenient_integral(src, 'funny', 'BIGINT')} AS funny,
        {_lenient_integral(src, 'cool', 'BIGINT')} AS cool,
        json_extract_string({src}, '$.text') AS text,
        json_extract_string({src}, '$.date') AS date,
        CASE WHEN regexp_matches(json_extract_string({src}, '$.date'), '{_DATE}')
             THEN TRY_CAST(replace(json_extract_string({src}, '$.date'), 'T', ' ') AS TIMESTAMP)
        END AS review_ts"""


# Lines of review_lines with blank / well-formed flags.
LINES_CTE = r"""
review_flags AS (
    SELECT *, CASE WHEN ok THEN line END AS jline FROM (
        SELECT file_name, run_id, line_no, line,
               regexp_matches(line, '^\s*$') AS blank,
               (NOT regexp_matches(line, '^\s*$')) AND json_valid(line)
                   AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' AS ok
        FROM review_lines
    )
)"""

# Outcome of every delivered landing file over runs 1..60 ({runs}).
_INGEST_TEMPLATE = LINES_CTE + r""",
deliveries AS (
    SELECT DISTINCT file_name, run_id FROM landing_files WHERE run_id BETWEEN 1 AND {runs}
),
delivery_stats AS (
    SELECT file_name, run_id,
           count(*) FILTER (WHERE NOT blank) AS records,
           count(*) FILTER (WHERE NOT blank AND NOT ok) AS malformed
    FROM review_flags WHERE run_id >= 1 GROUP BY file_name, run_id
),
delivery_info AS (
    SELECT d.file_name, d.run_id,
           coalesce(s.records, 0) AS records,
           coalesce(s.malformed, 0) AS malformed,
           regexp_matches(d.file_name, '^reviews_.*\.json') AS matches,
           d.file_name IN (SELECT filename FROM processed_files) AS known
    FROM deliveries d LEFT JOIN delivery_stats s USING (file_name, run_id)
),
first_good AS (
    SELECT file_name, min(run_id) AS ingest_run
    FROM delivery_info WHERE matches AND NOT known AND malformed = 0
    GROUP BY file_name
),
ingested AS (
    SELECT i.file_name, i.run_id, i.records
    FROM delivery_info i JOIN first_good g ON i.file_name = g.file_name AND i.run_id = g.ingest_run
)"""


def ingest_ctes(runs: int = 60) -> str:
    """CTEs ending in ``ingested``: the files ingest runs 1..runs take in."""
    return _INGEST_TEMPLATE.replace("{runs}", str(int(runs)))


INGEST_CTES = ingest_ctes(60)

LAKE_CTES = INGEST_CTES + f""",
lake_lines AS (
    SELECT f.* FROM review_flags f WHERE f.run_id = 0 AND NOT f.blank
    UNION ALL
    SELECT f.* FROM review_flags f JOIN ingested i USING (file_name, run_id) WHERE NOT f.blank
),
lake_typed AS (
    SELECT {_review_columns('jline')} FROM lake_lines
),
lake AS (
    SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
           review_ts, CAST(year(review_ts) AS INTEGER) AS review_year
    FROM lake_typed
),
deduped AS (
    SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, review_ts, review_year
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY review_ts DESC NULLS LAST, business_id DESC NULLS LAST,
                     user_id DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST,
                     funny DESC NULLS LAST, cool DESC NULLS LAST, text DESC NULLS LAST) AS rn
        FROM lake
    ) WHERE rn = 1
)"""

BUSINESS_CTE = r"""
business_flags AS (
    SELECT line FROM business_lines
    WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line)
),
business AS (
    SELECT json_extract_string(line, '$.business_id') AS business_id,
           json_extract_string(line, '$.name') AS name,
           json_extract_string(line, '$.address') AS address,
           json_extract_string(line, '$.city') AS city,
           json_extract_string(line, '$.state') AS state,
           json_extract_string(line, '$.postal_code') AS postal_code,
           """ + _lenient_double("line", "latitude") + """ AS latitude,
           """ + _lenient_double("line", "longitude") + """ AS longitude,
           json_extract_string(line, '$.categories') AS categories,
           """ + _lenient_double("line", "stars") + """ AS stars,
           """ + _lenient_integral("line", "review_count", "BIGINT") + """ AS review_count,
           """ + _lenient_integral("line", "is_open", "INTEGER") + """ AS is_open
    FROM business_flags
)"""

USERS_CTE = r"""
user_flags AS (
    SELECT line FROM user_lines
    WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line)
),
users AS (
    SELECT json_extract_string(line, '$.user_id') AS user_id,
           json_extract_string(line, '$.name') AS name,
           json_extract_string(line, '$.member_since') AS member_since,
           """ + _lenient_integral("line", "review_count", "BIGINT") + """ AS review_count,
           """ + _lenient_double("line", "average_stars") + """ AS average_stars,
           """ + _lenient_integral("line", "fans", "BIGINT") + """ AS fans
    FROM user_flags
)"""

_MONTHLY_SELECT = """
monthly AS (
    SELECT business_id,
           CAST(date_trunc('month', review_ts) AS TIMESTAMP) AS review_month,
           count(*) AS review_cnt,
           avg(stars) AS avg_stars,
           CAST(sum(useful) AS BIGINT) AS useful_votes,
           CAST(sum(funny) AS BIGINT) AS funny_votes,
           CAST(sum(cool) AS BIGINT) AS cool_votes
    FROM {source}
    GROUP BY 1, 2
)"""

_MART_FINAL = """
SELECT r.business_id, b.name, b.city, b.state, b.is_open, b.categories, r.review_month,
       r.review_cnt, round(r.avg_stars, 3) AS avg_stars, r.useful_votes, r.funny_votes,
       r.cool_votes
FROM monthly r JOIN business b USING (business_id)"""

# Rows per review year of the lake after the sixty runs, before deduplication.
REVIEWS_PER_YEAR_SQL = (
    "WITH" + LAKE_CTES + "\nSELECT review_year, count(*) AS cnt FROM lake GROUP BY 1 "
    "ORDER BY review_year ASC NULLS LAST"
)

# Latest version of every review id.
REVIEWS_DEDUPED_SQL = "WITH" + LAKE_CTES + "\nSELECT * FROM deduped"

# Typed view of every lake row.
STG_REVIEWS_SQL = (
    "WITH" + LAKE_CTES + "\nSELECT review_id, user_id, business_id, stars, useful, funny, cool, "
    "text, review_ts, review_year FROM lake"
)

# Per business and month rollup of deduplicated reviews.
MONTHLY_ROLLUP_SQL = (
    "WITH" + LAKE_CTES + "," + _MONTHLY_SELECT.format(source="deduped") + "\nSELECT * FROM monthly"
)

# Full build of the monthly ratings table over the lake after the sixty runs.
BUSINESS_MONTHLY_RATINGS_SQL = (
    "WITH" + LAKE_CTES + "," + BUSINESS_CTE + "," + _MONTHLY_SELECT.format(source="deduped")
    + _MART_FINAL
)

# Ledger after the sixty runs: the starting manifest plus one row per ingested file.
INGEST_LEDGER_SQL = (
    "WITH" + INGEST_CTES + """
SELECT filename, processed_at_utc, record_count FROM processed_files
UNION ALL
SELECT file_name AS filename,
       strftime(TIMESTAMP '2022-01-01 06:00:00' + run_id * INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%SZ')
           AS processed_at_utc,
       records AS record_count
FROM ingested"""
)

# Typed business rows of the business export.
STAGE_BUSINESS_SQL = "WITH" + BUSINESS_CTE + "\nSELECT * FROM business"

# Typed user rows of the user export.
STAGE_USERS_SQL = "WITH" + USERS_CTE + "\nSELECT * FROM users"

# Typed review rows of the bulk export.
STAGE_REVIEWS_SQL = (
    "WITH" + LINES_CTE + f""",
bulk AS (SELECT {_review_columns('jline')} FROM review_flags WHERE run_id = 0 AND NOT blank)
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, review_ts,
       CAST(year(review_ts) AS INTEGER) AS review_year
FROM bulk"""
)

# Deduplicated reviews dated from 2021-11-01 (three months before 2022-02-28 06:00).
REPROCESS_WINDOW_REVIEWS_SQL = (
    "WITH" + LAKE_CTES + "\nSELECT * FROM deduped WHERE review_ts >= TIMESTAMP '2021-11-01 00:00:00'"
)

# Table from the bulk export, then a delete-and-insert refresh from 2021-12-01.
REFRESH_INCREMENTAL_SQL = (
    "WITH" + LAKE_CTES + "," + BUSINESS_CTE + r""",
bulk_deduped AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY review_ts DESC NULLS LAST, business_id DESC NULLS LAST,
                     user_id DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST,
                     funny DESC NULLS LAST, cool DESC NULLS LAST, text DESC NULLS LAST) AS rn
        FROM (SELECT """ + _review_columns("jline") + r""" FROM review_flags WHERE run_id = 0 AND NOT blank)
    ) WHERE rn = 1
),
target_monthly AS (
    SELECT business_id, CAST(date_trunc('month', review_ts) AS TIMESTAMP) AS review_month,
           count(*) AS review_cnt, avg(stars) AS avg_stars,
           CAST(sum(useful) AS BIGINT) AS useful_votes, CAST(sum(funny) AS BIGINT) AS funny_votes,
           CAST(sum(cool) AS BIGINT) AS cool_votes
    FROM bulk_deduped GROUP BY 1, 2
),
target AS (
    SELECT r.business_id, b.name, b.city, b.state, b.is_open, b.categories, r.review_month,
           r.review_cnt, round(r.avg_stars, 3) AS avg_stars, r.useful_votes, r.funny_votes,
           r.cool_votes
    FROM target_monthly r JOIN business b USING (business_id)
),
delta_monthly AS (
    SELECT business_id, CAST(date_trunc('month', review_ts) AS TIMESTAMP) AS review_month,
           count(*) AS review_cnt, avg(stars) AS avg_stars,
           CAST(sum(useful) AS BIGINT) AS useful_votes, CAST(sum(funny) AS BIGINT) AS funny_votes,
           CAST(sum(cool) AS BIGINT) AS cool_votes
    FROM deduped WHERE review_ts >= TIMESTAMP '2021-12-01 00:00:00' GROUP BY 1, 2
),
delta AS (
    SELECT r.business_id, b.name, b.city, b.state, b.is_open, b.categories, r.review_month,
           r.review_cnt, round(r.avg_stars, 3) AS avg_stars, r.useful_votes, r.funny_votes,
           r.cool_votes
    FROM delta_monthly r JOIN business b USING (business_id)
)
SELECT * FROM target t
WHERE NOT EXISTS (
    SELECT 1 FROM delta d
    WHERE d.business_id IS NOT DISTINCT FROM t.business_id
      AND d.review_month IS NOT DISTINCT FROM t.review_month)
UNION ALL
SELECT * FROM delta"""
)

# The fifteen data-quality checks over the lake after the sixty runs.
QUALITY_REPORT_SQL = (
    "WITH" + LAKE_CTES + "," + BUSINESS_CTE + "," + USERS_CTE + ","
    + _MONTHLY_SELECT.format(source="deduped") + """,
mart AS (""" + _MART_FINAL + """
),
checks AS (
SELECT 'stg_reviews' AS model, 'not_null' AS "check", 'review_id' AS columns,
       count(*) FILTER (WHERE review_id IS NULL) AS failures FROM lake
UNION ALL SELECT 'stg_reviews', 'not_null', 'business_id', count(*) FILTER (WHERE business_id IS NULL) FROM lake
UNION ALL SELECT 'stg_reviews', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM lake
UNION ALL SELECT 'stg_business', 'not_null', 'business_id', count(*) FILTER (WHERE business_id IS NULL) FROM business
UNION ALL SELECT 'stg_business', 'unique', 'business_id',
    (SELECT count(*) FROM (SELECT business_id FROM business WHERE business_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_users', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL SELECT 'stg_users', 'unique', 'user_id',
    (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'int_reviews_deduped', 'not_null', 'review_id', count(*) FILTER (WHERE review_id IS NULL) FROM deduped
UNION ALL SELECT 'int_reviews_deduped', 'not_null', 'business_id', count(*) FILTER (WHERE business_id IS NULL) FROM deduped
UNION ALL SELECT 'int_reviews_deduped', 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM deduped
UNION ALL SELECT 'int_reviews_deduped', 'unique', 'review_id',
    (SELECT count(*) FROM (SELECT review_id FROM deduped WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'mart_business_monthly_ratings', 'not_null', 'business_id', count(*) FILTER (WHERE business_id IS NULL) FROM mart
UNION ALL SELECT 'mart_business_monthly_ratings', 'not_null', 'review_month', count(*) FILTER (WHERE review_month IS NULL) FROM mart
UNION ALL SELECT 'mart_business_monthly_ratings', 'not_null', 'review_cnt', count(*) FILTER (WHERE review_cnt IS NULL) FROM mart
UNION ALL SELECT 'mart_business_monthly_ratings', 'unique_combination', 'business_id,review_month',
    (SELECT count(*) FROM (SELECT business_id, review_month FROM mart GROUP BY 1, 2 HAVING count(*) > 1))
)
SELECT model, "check", columns, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM checks"""
)

# Records and blank lines per delivered review file.
LOAD_RECORD_COUNTS_SQL = (
    "WITH" + LINES_CTE + """,
files AS (
    SELECT DISTINCT file_name, run_id FROM review_lines WHERE run_id = 0
    UNION
    SELECT DISTINCT file_name, run_id FROM landing_files
),
counts AS (
    SELECT file_name, run_id, count(*) FILTER (WHERE NOT blank) AS records,
           count(*) FILTER (WHERE blank) AS blank_lines
    FROM review_flags GROUP BY 1, 2
)
SELECT f.file_name, f.run_id, coalesce(c.records, 0) AS records,
       coalesce(c.blank_lines, 0) AS blank_lines
FROM files f LEFT JOIN counts c USING (file_name, run_id)"""
)

# Non-blank review lines that are not exactly one JSON object.
MALFORMED_LINES_SQL = (
    "WITH" + LINES_CTE + "\nSELECT file_name, run_id, line_no, line FROM review_flags "
    "WHERE NOT blank AND NOT ok"
)

# Review rating counts per star level and business.
RATING_DISTRIBUTION_SQL = (
    "WITH" + LAKE_CTES + """
SELECT business_id,
       count(*) FILTER (WHERE stars = 1.0) AS stars_1,
       count(*) FILTER (WHERE stars = 2.0) AS stars_2,
       count(*) FILTER (WHERE stars = 3.0) AS stars_3,
       count(*) FILTER (WHERE stars = 4.0) AS stars_4,
       count(*) FILTER (WHERE stars = 5.0) AS stars_5,
       count(*) FILTER (WHERE stars IS NOT NULL AND stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS other_stars,
       count(*) FILTER (WHERE stars IS NULL) AS null_stars,
       count(*) AS total
FROM deduped GROUP BY business_id"""
)

# Top ten businesses per month by deduplicated reviews.
TOP_BUSINESSES_PER_MONTH_SQL = (
    "WITH" + LAKE_CTES + """,
counts AS (
    SELECT CAST(date_trunc('month', review_ts) AS TIMESTAMP) AS review_month, business_id,
           count(*) AS reviews
    FROM deduped WHERE business_id IS NOT NULL AND review_ts IS NOT NULL GROUP BY 1, 2
)
SELECT review_month, CAST(rank AS INTEGER) AS rank, business_id, reviews FROM (
    SELECT *, row_number() OVER (PARTITION BY review_month ORDER BY reviews DESC, business_id ASC) AS rank
    FROM counts
) WHERE rank <= 10"""
)

# Per ingest run, the landing files it takes.
PENDING_LANDING_FILES_SQL = (
    "WITH" + INGEST_CTES + """,
ordered AS (
    SELECT *, lead(run_id) OVER (PARTITION BY file_name ORDER BY run_id) AS next_run
    FROM delivery_info
),
spans AS (
    SELECT o.*, g.ingest_run,
           CASE WHEN g.ingest_run = o.run_id THEN o.run_id ELSE coalesce(o.next_run - 1, 60) END AS last_run
    FROM ordered o LEFT JOIN first_good g USING (file_name)
),
listed AS (
    SELECT s.*, r.listed_run
    FROM spans s, LATERAL (SELECT unnest(range(s.run_id, s.last_run + 1)) AS listed_run) r
)
SELECT listed_run AS run_id, file_name FROM listed
WHERE matches AND NOT known AND (ingest_run IS NULL OR ingest_run >= listed_run)"""
)


def _with(*ctes: str) -> str:
    return "WITH" + ",".join(ctes) + "\n"


_MONTH = "CAST(date_trunc('month', review_ts) AS TIMESTAMP)"

# Per business and month pre-aggregates of deduplicated reviews with a time.
_PER_BUSINESS_MONTH = f"""
per_bm AS (
    SELECT business_id, {_MONTH} AS review_month, count(*) AS n, sum(stars) AS s, count(stars) AS c
    FROM deduped WHERE review_ts IS NOT NULL GROUP BY 1, 2
)"""

# Reviews, businesses and mean rating per normalised city, state and month.
CITY_MONTHLY_RATINGS_SQL = _with(LAKE_CTES, BUSINESS_CTE, _PER_BUSINESS_MONTH, r"""
places AS (
    SELECT DISTINCT business_id, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city, state
    FROM business WHERE business_id IS NOT NULL AND city IS NOT NULL
)""") + """
SELECT p.city, p.state, r.review_month, CAST(sum(r.n) AS BIGINT) AS reviews,
       count(DISTINCT r.business_id) AS businesses, sum(r.s) / sum(r.c) AS avg_stars
FROM per_bm r JOIN places p USING (business_id)
GROUP BY 1, 2, 3"""

# Reviews, businesses and mean rating per category and month.
CATEGORY_MONTHLY_RATINGS_SQL = _with(LAKE_CTES, BUSINESS_CTE, _PER_BUSINESS_MONTH, r"""
cats AS (
    SELECT DISTINCT business_id, category FROM (
        SELECT business_id,
               regexp_replace(unnest(string_split(categories, ',')), '^\s+|\s+$', '', 'g') AS category
        FROM business WHERE business_id IS NOT NULL AND categories IS NOT NULL
    ) WHERE category <> ''
)""") + """
SELECT c.category, r.review_month, CAST(sum(r.n) AS BIGINT) AS reviews,
       count(DISTINCT r.business_id) AS businesses, sum(r.s) / sum(r.c) AS avg_stars
FROM per_bm r JOIN cats c USING (business_id)
GROUP BY 1, 2"""

# Reviews whose business is missing from the business export.
ORPHAN_REVIEWS_SQL = _with(LAKE_CTES, BUSINESS_CTE) + """
SELECT business_id, count(*) AS reviews, min(review_ts) AS first_review_ts, max(review_ts) AS last_review_ts
FROM deduped d
WHERE business_id IS NULL OR business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
GROUP BY 1"""

# Reviews written by users missing from the user export.
ORPHAN_USER_REVIEWS_SQL = _with(LAKE_CTES, USERS_CTE) + """
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses
FROM deduped
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY 1"""

_COUNTS = """
counts AS (
    SELECT business_id, count(*) AS counted, min(review_ts) AS first_ts, max(review_ts) AS last_ts,
           avg(stars) AS mean_stars, count(stars) AS rated
    FROM deduped WHERE business_id IS NOT NULL GROUP BY 1
)"""

# Every staged business with its review count and first and latest review time.
BUSINESS_FIRST_LAST_REVIEW_SQL = _with(LAKE_CTES, BUSINESS_CTE, _COUNTS) + """
SELECT b.business_id, coalesce(c.counted, 0) AS reviews, c.first_ts AS first_review_ts,
       c.last_ts AS last_review_ts
FROM (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL) b
LEFT JOIN counts c USING (business_id)"""

# Stated review count against the deduplicated reviews, per staged business row.
BUSINESS_REVIEW_COUNT_CHECK_SQL = _with(LAKE_CTES, BUSINESS_CTE, _COUNTS) + """
SELECT b.business_id, b.review_count AS stated_count, coalesce(c.counted, 0) AS counted,
       coalesce(c.counted, 0) - b.review_count AS difference
FROM business b LEFT JOIN counts c USING (business_id)"""

# Stated stars against the half-star-rounded mean, per staged business row.
BUSINESS_STAR_RECONCILIATION_SQL = _with(LAKE_CTES, BUSINESS_CTE, _COUNTS) + """
SELECT b.business_id, b.stars AS stated_stars, floor(c.mean_stars * 2 + 0.5) / 2 AS computed_stars,
       coalesce(c.rated, 0) AS reviews, b.stars = floor(c.mean_stars * 2 + 0.5) / 2 AS matches
FROM business b LEFT JOIN counts c USING (business_id)"""

# Versions, time and rating spans and distinct texts per review id.
REVIEW_VERSION_HISTORY_SQL = _with(LAKE_CTES) + """
SELECT review_id, count(*) AS versions, count(*) FILTER (WHERE review_ts IS NULL) AS null_ts_versions,
       min(review_ts) AS first_ts, max(review_ts) AS last_ts, min(stars) AS min_stars,
       max(stars) AS max_stars, count(DISTINCT text) AS distinct_texts
FROM lake WHERE review_id IS NOT NULL GROUP BY 1"""

# Review ids whose versions disagree on business or author.
REVIEW_ID_CONFLICTS_SQL = _with(LAKE_CTES) + """
SELECT review_id, versions, business_ids, user_ids FROM (
    SELECT review_id, count(*) AS versions, count(DISTINCT business_id) AS business_ids,
           count(DISTINCT user_id) AS user_ids,
           count(*) FILTER (WHERE business_id IS NULL) AS nb, count(*) FILTER (WHERE user_id IS NULL) AS nu
    FROM lake WHERE review_id IS NOT NULL GROUP BY 1
) WHERE business_ids > 1 OR user_ids > 1 OR (nb > 0 AND business_ids > 0) OR (nu > 0 AND user_ids > 0)"""

# Reviews whose latest version changed the earliest version's rating.
EDITED_REVIEWS_SQL = _with(LAKE_CTES, """
dated AS (SELECT * FROM lake WHERE review_id IS NOT NULL AND review_ts IS NOT NULL),
firsts AS (
    SELECT review_id, review_ts AS first_ts, stars AS first_stars FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_ts ASC NULLS LAST,
            business_id ASC NULLS LAST, user_id ASC NULLS LAST, stars ASC NULLS LAST,
            useful ASC NULLS LAST, funny ASC NULLS LAST, cool ASC NULLS LAST, text ASC NULLS LAST) AS rn
        FROM dated) WHERE rn = 1
),
lasts AS (
    SELECT review_id, review_ts AS latest_ts, stars AS latest_stars FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_ts DESC NULLS LAST,
            business_id DESC NULLS LAST, user_id DESC NULLS LAST, stars DESC NULLS LAST,
            useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST, text DESC NULLS LAST) AS rn
        FROM dated) WHERE rn = 1
)""") + """
SELECT f.review_id, first_ts, first_stars, latest_ts, latest_stars, latest_stars - first_stars AS delta
FROM firsts f JOIN lasts l USING (review_id)
WHERE first_stars IS NOT NULL AND latest_stars IS NOT NULL AND first_stars <> latest_stars"""

# Per reviewing user: activity and the count the user export states.
USER_ACTIVITY_SUMMARY_SQL = _with(LAKE_CTES, USERS_CTE) + """
SELECT a.user_id, a.reviews, a.businesses, a.avg_stars, a.first_review_ts, a.last_review_ts,
       s.stated AS stated_review_count
FROM (
    SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses,
           avg(stars) AS avg_stars, min(review_ts) AS first_review_ts, max(review_ts) AS last_review_ts
    FROM deduped WHERE user_id IS NOT NULL GROUP BY 1
) a LEFT JOIN (SELECT user_id, max(review_count) AS stated FROM users GROUP BY 1) s USING (user_id)"""

# Reviews and mean rating per ISO weekday and hour.
REVIEW_WEEKDAY_HOUR_ACTIVITY_SQL = _with(LAKE_CTES) + """
SELECT CAST(isodow(review_ts) AS INTEGER) AS weekday, CAST(hour(review_ts) AS INTEGER) AS hour,
       count(*) AS reviews, avg(stars) AS avg_stars
FROM deduped WHERE review_ts IS NOT NULL GROUP BY 1, 2"""

# Trailing three-month reviews and mean rating per business month.
ROLLING_THREE_MONTH_RATINGS_SQL = _with(LAKE_CTES, _PER_BUSINESS_MONTH) + """
SELECT a.business_id, a.review_month, CAST(sum(b.n) AS BIGINT) AS reviews_3m, sum(b.s) / sum(b.c) AS avg_stars_3m
FROM per_bm a JOIN per_bm b
  ON a.business_id = b.business_id
 AND b.review_month BETWEEN a.review_month - INTERVAL 2 MONTH AND a.review_month
WHERE a.business_id IS NOT NULL
GROUP BY 1, 2"""

# Per month: active, new and returning reviewers and reviews.
NEW_VS_RETURNING_REVIEWERS_SQL = _with(LAKE_CTES, f"""
rows AS (SELECT user_id, {_MONTH} AS review_month FROM deduped WHERE user_id IS NOT NULL AND review_ts IS NOT NULL),
firsts AS (SELECT user_id, min(review_month) AS first_month FROM rows GROUP BY 1)""") + """
SELECT review_month, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE review_month = first_month) AS new_users,
       count(DISTINCT user_id) FILTER (WHERE review_month <> first_month) AS returning_users,
       count(*) AS reviews
FROM rows JOIN firsts USING (user_id) GROUP BY 1"""

# Month-over-month change of each business's mean rating.
BUSINESS_RATING_TREND_SQL = _with(LAKE_CTES, _MONTHLY_SELECT.format(source="deduped")) + """
SELECT business_id, review_month, avg_stars,
       lag(review_month) OVER w AS prev_month, lag(avg_stars) OVER w AS prev_avg_stars,
       avg_stars - lag(avg_stars) OVER w AS change
FROM monthly WHERE business_id IS NOT NULL AND review_month IS NOT NULL
WINDOW w AS (PARTITION BY business_id ORDER BY review_month)"""

# Per business, reviews mentioning the word "mojador", ignoring case.
REVIEWS_MENTIONING_TERM_SQL = _with(LAKE_CTES, r"""
marked AS (
    SELECT business_id, stars,
           regexp_matches(lower(text), '(^|[^\pL\pN])mojador([^\pL\pN]|$)') AS m
    FROM deduped WHERE text IS NOT NULL AND business_id IS NOT NULL
)""") + """
SELECT business_id, count(*) FILTER (WHERE m) AS mentions, count(*) AS reviews,
       avg(stars) FILTER (WHERE m) AS avg_stars_mentioning
FROM marked GROUP BY 1 HAVING count(*) FILTER (WHERE m) > 0"""

# Directed friend pairs from the comma-separated friends text.
USER_FRIEND_EDGES_SQL = r"""
SELECT DISTINCT user_id, friend_id FROM (
    SELECT json_extract_string(line, '$.user_id') AS user_id,
           regexp_replace(unnest(string_split(json_extract_string(line, '$.friends'), ',')), '^\s+|\s+$', '', 'g') AS friend_id
    FROM user_lines WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line)
) WHERE user_id IS NOT NULL AND friend_id <> '' AND friend_id <> 'None' AND friend_id <> user_id"""

# Opening spans per business and weekday with minutes open.
BUSINESS_OPEN_HOURS_SQL = r"""
WITH entries AS (
    SELECT json_extract_string(line, '$.business_id') AS business_id, k AS day,
           json_extract_string(json_extract(line, '$.hours'), '$."' || k || '"') AS span
    FROM (
        SELECT line, unnest(json_keys(json_extract(line, '$.hours'))) AS k
        FROM business_lines
        WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line)
          AND json_type(line, '$.hours') = 'OBJECT'
    )
),
parts AS (
    SELECT business_id, day,
           CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) AS oh,
           CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS om,
           CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) AS ch,
           CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 4) AS INTEGER) AS cm
    FROM entries
    WHERE business_id IS NOT NULL
      AND regexp_matches(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$')
)
SELECT DISTINCT business_id, day, printf('%02d:%02d', oh, om) AS opens, printf('%02d:%02d', ch, cm) AS closes,
       CAST(CASE WHEN (ch * 60 + cm) - (oh * 60 + om) <= 0 THEN (ch * 60 + cm) - (oh * 60 + om) + 1440
                 ELSE (ch * 60 + cm) - (oh * 60 + om) END AS INTEGER) AS minutes_open
FROM parts"""

# Well-formed review lines whose date is given but does not parse.
BAD_REVIEW_DATES_SQL = _with(LINES_CTE) + f"""
SELECT file_name, run_id, line_no, json_extract_string(jline, '$.review_id') AS review_id,
       json_extract_string(jline, '$.date') AS date
FROM review_flags
WHERE ok AND json_type(jline, '$.date') IS NOT NULL AND json_type(jline, '$.date') <> 'NULL'
  AND NOT coalesce(regexp_matches(json_extract_string(jline, '$.date'), '{_DATE}')
                   AND TRY_CAST(replace(json_extract_string(jline, '$.date'), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)"""

# Review lines repeated verbatim.
EXACT_DUPLICATE_LINES_SQL = _with(LINES_CTE) + """
SELECT sha256(line) AS line_sha256,
       json_extract_string(any_value(jline), '$.review_id') AS review_id,
       count(*) AS occurrences, count(DISTINCT (file_name, run_id)) AS deliveries
FROM review_flags WHERE NOT blank GROUP BY sha256(line) HAVING count(*) >= 2"""

# Staged rows NULL in a checked id column, once per such column.
CHECK_NOT_NULL_SQL = _with(LAKE_CTES, """
stg AS (SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, review_ts, review_year FROM lake)""") + """
SELECT *, 'review_id' AS failed_column FROM stg WHERE review_id IS NULL
UNION ALL SELECT *, 'business_id' FROM stg WHERE business_id IS NULL
UNION ALL SELECT *, 'user_id' FROM stg WHERE user_id IS NULL"""

# Repeated non-NULL keys of staged businesses, staged users and deduplicated reviews.
CHECK_UNIQUE_SQL = _with(LAKE_CTES, BUSINESS_CTE, USERS_CTE) + """
SELECT 'stg_business' AS model, 'business_id' AS "column", business_id AS value, count(*) AS occurrences
FROM business WHERE business_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'stg_users', 'user_id', user_id, count(*) FROM users WHERE user_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'int_reviews_deduped', 'review_id', review_id, count(*) FROM deduped WHERE review_id IS NOT NULL
GROUP BY 3 HAVING count(*) > 1"""

# Business and month pairs held by more than one row of the monthly table.
CHECK_UNIQUE_COMBINATION_SQL = _with(LAKE_CTES, BUSINESS_CTE, _MONTHLY_SELECT.format(source="deduped"), """
mart AS (""" + _MART_FINAL + """)""") + """
SELECT business_id, review_month, count(*) AS occurrences FROM mart GROUP BY 1, 2 HAVING count(*) > 1"""

# Table from the bulk export with every month from 2021-12 recomputed over the whole lake.
REBUILD_MONTHS_SQL = _with(LAKE_CTES, BUSINESS_CTE, _MONTHLY_SELECT.format(source="deduped"), """
full_mart AS (""" + _MART_FINAL + """),
bulk_deduped AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY review_ts DESC NULLS LAST, business_id DESC NULLS LAST,
                     user_id DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST,
                     funny DESC NULLS LAST, cool DESC NULLS LAST, text DESC NULLS LAST) AS rn
        FROM (SELECT """ + _review_columns("jline") + """ FROM review_flags WHERE run_id = 0 AND NOT blank)
    ) WHERE rn = 1
),
bulk_monthly AS (
    SELECT business_id, CAST(date_trunc('month', review_ts) AS TIMESTAMP) AS review_month,
           count(*) AS review_cnt, avg(stars) AS avg_stars,
           CAST(sum(useful) AS BIGINT) AS useful_votes, CAST(sum(funny) AS BIGINT) AS funny_votes,
           CAST(sum(cool) AS BIGINT) AS cool_votes
    FROM bulk_deduped GROUP BY 1, 2
),
target AS (
    SELECT r.business_id, b.name, b.city, b.state, b.is_open, b.categories, r.review_month,
           r.review_cnt, round(r.avg_stars, 3) AS avg_stars, r.useful_votes, r.funny_votes, r.cool_votes
    FROM bulk_monthly r JOIN business b USING (business_id)
)""") + """
SELECT * FROM target WHERE review_month < TIMESTAMP '2021-12-01 00:00:00' OR review_month IS NULL
UNION ALL
SELECT * FROM full_mart WHERE review_month >= TIMESTAMP '2021-12-01 00:00:00'"""

# Rows appended to the lake by the landing ingest, with the lake's columns.
INGESTED_ROWS_SQL = _with(INGEST_CTES, f"""
appended AS (
    SELECT {_review_columns('jline')}
    FROM review_flags f JOIN ingested i USING (file_name, run_id) WHERE NOT f.blank
)""") + """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, review_ts,
       CAST(year(review_ts) AS INTEGER) AS review_year
FROM appended"""

# Every lake row after the sixty runs, with the lake's columns.
LAKE_ROWS_SQL = _with(LAKE_CTES) + "SELECT * FROM lake"

# Per delivered landing file: records, blank, malformed, missing ids and bad dates.
FILE_QUALITY_COUNTS_SQL = _with(LINES_CTE, f"""
counts AS (
    SELECT file_name, run_id,
           count(*) FILTER (WHERE NOT blank) AS records,
           count(*) FILTER (WHERE blank) AS blank_lines,
           count(*) FILTER (WHERE NOT blank AND NOT ok) AS malformed_lines,
           count(*) FILTER (WHERE ok AND json_extract_string(jline, '$.review_id') IS NULL) AS null_review_ids,
           count(*) FILTER (WHERE ok AND json_extract_string(jline, '$.business_id') IS NULL) AS null_business_ids,
           count(*) FILTER (WHERE ok AND json_type(jline, '$.date') IS NOT NULL AND json_type(jline, '$.date') <> 'NULL'
               AND NOT coalesce(regexp_matches(json_extract_string(jline, '$.date'), '{_DATE}')
                   AND TRY_CAST(replace(json_extract_string(jline, '$.date'), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS bad_dates
    FROM review_flags WHERE run_id >= 1 GROUP BY 1, 2
)""") + """
SELECT l.file_name, l.run_id, coalesce(records, 0) AS records, coalesce(blank_lines, 0) AS blank_lines,
       coalesce(malformed_lines, 0) AS malformed_lines, coalesce(null_review_ids, 0) AS null_review_ids,
       coalesce(null_business_ids, 0) AS null_business_ids, coalesce(bad_dates, 0) AS bad_dates
FROM (SELECT DISTINCT file_name, run_id FROM landing_files) l LEFT JOIN counts c USING (file_name, run_id)"""

# Per cohort year: staged users, those who reviewed, and their reviews.
REVIEWER_COHORTS_SQL = _with(LAKE_CTES, USERS_CTE, """
per_user AS (
    SELECT user_id, min(CASE WHEN regexp_matches(substr(member_since, 1, 4), '^[0-9]{4}$')
                             THEN CAST(substr(member_since, 1, 4) AS INTEGER) END) AS cohort_year
    FROM users WHERE user_id IS NOT NULL GROUP BY 1
),
written AS (SELECT user_id, count(*) AS reviews FROM deduped WHERE user_id IS NOT NULL GROUP BY 1)""") + """
SELECT cohort_year, count(*) AS users, count(w.user_id) AS reviewing_users,
       CAST(coalesce(sum(w.reviews), 0) AS BIGINT) AS reviews
FROM per_user p LEFT JOIN written w USING (user_id) GROUP BY 1"""


# The monthly table from the bulk export, merged with the ratings of runs 1..30's rows.
DELETE_INSERT_SQL = _with(ingest_ctes(30), BUSINESS_CTE, f"""
appended AS (
    SELECT {_review_columns('jline')}
    FROM review_flags f JOIN ingested i USING (file_name, run_id) WHERE NOT f.blank
),
bulk AS (
    SELECT {_review_columns('jline')} FROM review_flags WHERE run_id = 0 AND NOT blank
),
ranked_delta AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_ts DESC NULLS LAST,
        business_id DESC NULLS LAST, user_id DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST,
        funny DESC NULLS LAST, cool DESC NULLS LAST, text DESC NULLS LAST) AS rn FROM appended) WHERE rn = 1
),
ranked_bulk AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_ts DESC NULLS LAST,
        business_id DESC NULLS LAST, user_id DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST,
        funny DESC NULLS LAST, cool DESC NULLS LAST, text DESC NULLS LAST) AS rn FROM bulk) WHERE rn = 1
),
m_delta AS (
    SELECT business_id, {_MONTH} AS review_month, count(*) AS review_cnt, avg(stars) AS avg_stars,
           CAST(sum(useful) AS BIGINT) AS useful_votes, CAST(sum(funny) AS BIGINT) AS funny_votes,
           CAST(sum(cool) AS BIGINT) AS cool_votes
    FROM ranked_delta GROUP BY 1, 2
),
m_bulk AS (
    SELECT business_id, {_MONTH} AS review_month, count(*) AS review_cnt, avg(stars) AS avg_stars,
           CAST(sum(useful) AS BIGINT) AS useful_votes, CAST(sum(funny) AS BIGINT) AS funny_votes,
           CAST(sum(cool) AS BIGINT) AS cool_votes
    FROM ranked_bulk GROUP BY 1, 2
),
delta AS (
    SELECT r.business_id, b.name, b.city, b.state, b.is_open, b.categories, r.review_month, r.review_cnt,
           round(r.avg_stars, 3) AS avg_stars, r.useful_votes, r.funny_votes, r.cool_votes
    FROM m_delta r JOIN business b USING (business_id)
),
target AS (
    SELECT r.business_id, b.name, b.city, b.state, b.is_open, b.categories, r.review_month, r.review_cnt,
           round(r.avg_stars, 3) AS avg_stars, r.useful_votes, r.funny_votes, r.cool_votes
    FROM m_bulk r JOIN business b USING (business_id)
)""") + """
SELECT * FROM target t
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.business_id IS NOT DISTINCT FROM t.business_id
                  AND d.review_month IS NOT DISTINCT FROM t.review_month)
UNION ALL SELECT * FROM delta"""

# The fifteen checks of the batch job: bulk export only, no landing files.
FULL_BUILD_JOB_SQL = (
    QUALITY_REPORT_SQL.replace(
        "SELECT f.* FROM review_flags f JOIN ingested i USING (file_name, run_id) WHERE NOT f.blank",
        "SELECT f.* FROM review_flags f WHERE false",
    )
)

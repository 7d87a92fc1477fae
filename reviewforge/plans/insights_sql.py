"""Plain SQL statements of what the queries in ``insights`` return, for cross-checking with DuckDB."""

from reviewforge.plans.expected_sql import _CATALOG_LINES_CTE, _CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE, _review_field_casts, _with

_LOGGED_CTE = r"""
lj AS (SELECT received_at, CASE WHEN json_valid(value) THEN value END AS j FROM review_log_lines),
logged AS (
  SELECT received_at, json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.parent_asin') AS parent_asin,
         TRY_CAST(json_extract_string(j, '$.rating') AS FLOAT) AS rating
  FROM lj WHERE json_type(j) = 'OBJECT'
),
lr AS (SELECT * FROM logged WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating BETWEEN 1.0 AND 5.0)"""

_NORMAL_CATEGORY = r"lower(regexp_replace(main_category, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))"

REVIEW_PRIOR_HISTORY_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """
SELECT user_id, parent_asin, timestamp, rating, count(*) OVER p, avg(rating) OVER p, count(*) OVER u, avg(rating) OVER u
FROM cr
WINDOW p AS (PARTITION BY parent_asin ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
)

REVIEWER_ACTIVITY_SESSIONS_SQL = (
    _with(_LOGGED_CTE)
    + """,
arrivals AS (
  SELECT user_id, parent_asin, received_at FROM lr
  UNION ALL
  SELECT user_id, parent_asin, received_at FROM review_records
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND CAST(rating AS FLOAT) BETWEEN 1.0 AND 5.0
),
marked AS (
  SELECT *, epoch_us(received_at) AS us, lag(epoch_us(received_at)) OVER (PARTITION BY user_id ORDER BY received_at) AS before
  FROM arrivals WHERE user_id <> ''
),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR us - before >= 3600000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY us) AS session
  FROM marked
)
SELECT user_id, min(received_at), max(received_at), (max(us) - min(us)) / 1000000.0, count(*), list_sort(list(DISTINCT parent_asin))
FROM numbered GROUP BY user_id, session"""
)

_SIMILARITY_CTE = """
n AS (SELECT parent_asin, count(*) AS n FROM e GROUP BY 1),
s AS (
  SELECT a.parent_asin AS p, b.parent_asin AS q, count(*) / sqrt(min(x.n) * min(y.n)) AS similarity
  FROM e a JOIN e b ON a.user_id = b.user_id AND a.parent_asin <> b.parent_asin
  JOIN n x ON x.parent_asin = a.parent_asin JOIN n y ON y.parent_asin = b.parent_asin
  GROUP BY 1, 2 HAVING count(*) >= 3
),
scored AS (
  SELECT e.user_id, q, round(sum(similarity), 6) AS score FROM e JOIN s ON e.parent_asin = s.p
  WHERE NOT EXISTS (SELECT 1 FROM e o WHERE o.user_id = e.user_id AND o.parent_asin = q)
  GROUP BY 1, 2
),
listed AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, q) AS rank, q AS parent_asin, score
  FROM scored WHERE score > 0 QUALIFY rank <= 10
)"""

SHARED_REVIEWER_RECOMMENDATIONS_SQL = (
    _with(_CLEAN_REVIEWS_CTE, "\ne AS (SELECT DISTINCT user_id, parent_asin FROM cr WHERE user_id <> '')", _SIMILARITY_CTE)
    + "\nSELECT * FROM listed"
)

_BACKTEST_CTE = """
named AS (SELECT user_id, parent_asin, timestamp, rating FROM cr WHERE user_id <> ''),
held AS (
  SELECT user_id, max(ROW(timestamp, parent_asin))[2] AS held_out_asin FROM named GROUP BY 1
  HAVING count(DISTINCT parent_asin) > 1
),
rest AS (
  SELECT named.*, held_out_asin FROM named LEFT JOIN held USING (user_id)
  WHERE held_out_asin IS NULL OR parent_asin <> held_out_asin
),
popular AS (SELECT parent_asin, round(count(*) * avg(rating) * CAST(0.01 AS DOUBLE), 6) AS score FROM rest GROUP BY 1),
placed AS (
  SELECT h.user_id, h.held_out_asin, CASE WHEN any_value(mine.score) IS NOT NULL THEN 1 + count(other.parent_asin) END AS rank
  FROM held h LEFT JOIN popular mine ON mine.parent_asin = h.held_out_asin
  LEFT JOIN popular other ON (other.score > mine.score OR (other.score = mine.score AND other.parent_asin < mine.parent_asin))
    AND NOT EXISTS (SELECT 1 FROM rest WHERE rest.user_id = h.user_id AND rest.parent_asin = other.parent_asin)
  GROUP BY 1, 2
)"""

POPULARITY_BACKTEST_SQL = _with(_CLEAN_REVIEWS_CTE, _BACKTEST_CTE) + "\nSELECT * FROM placed"

RECOMMENDER_COMPARISON_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _BACKTEST_CTE, "\ne AS (SELECT DISTINCT user_id, parent_asin FROM rest)", _SIMILARITY_CTE)
    + """,
places AS (
  SELECT 'popular' AS recommender, user_id, rank FROM placed
  UNION ALL
  SELECT 'shared', h.user_id, l.rank FROM held h LEFT JOIN listed l ON l.user_id = h.user_id AND l.parent_asin = h.held_out_asin
)
SELECT r.recommender, count(user_id), count(*) FILTER (rank <= 10),
       avg(CASE WHEN user_id IS NULL THEN NULL WHEN rank <= 10 THEN 1.0 / rank ELSE 0.0 END)
FROM (VALUES ('popular'), ('shared')) r(recommender) LEFT JOIN places USING (recommender) GROUP BY 1"""
)

COMPLAINT_TERMS_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + r""",
numbered AS (SELECT row_number() OVER () AS review, parent_asin, rating <= 2 AS low, text FROM cr),
placed AS (
  SELECT review, main_category, low, text FROM numbered JOIN (SELECT DISTINCT parent_asin, main_category FROM kc) USING (parent_asin)
),
totals AS (SELECT main_category, count(*) FILTER (low) AS all_low, count(*) FILTER (NOT low) AS all_other FROM placed GROUP BY 1),
words AS (
  SELECT DISTINCT review, main_category, low, unnest(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+')) AS token FROM placed
),
shares AS (
  SELECT w.main_category, token, CASE WHEN any_value(all_low) > 0 THEN count(*) FILTER (low) / any_value(all_low) ELSE 0 END AS low_share,
         CASE WHEN any_value(all_other) > 0 THEN count(*) FILTER (NOT low) / any_value(all_other) ELSE 0 END AS other_share
  FROM words w JOIN totals t ON w.main_category IS NOT DISTINCT FROM t.main_category WHERE token <> '' GROUP BY 1, 2
)
SELECT main_category, row_number() OVER (PARTITION BY main_category ORDER BY round(low_share - other_share, 6) DESC, token) AS rank,
       token, low_share, other_share, round(low_share - other_share, 6) AS gap
FROM shares WHERE round(low_share - other_share, 6) > 0 QUALIFY rank <= 20"""
)

ATTRIBUTE_RATINGS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + r""",
kept AS (
  SELECT parent_asin, CASE WHEN json_valid(details) THEN details END AS j FROM catalog_records
  WHERE parent_asin IS NOT NULL AND (price IS NULL
     OR regexp_matches(regexp_replace(price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                       '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
),
pairs AS (
  SELECT DISTINCT parent_asin, lower(e.key) AS attribute, json_extract_string(e.value, '$') AS value
  FROM kept, json_each(j) AS e WHERE json_type(j) = 'OBJECT' AND e.type = 'VARCHAR'
),
r AS (SELECT parent_asin, count(*) AS n, sum(CAST(rating AS DOUBLE)) AS total FROM cr GROUP BY 1)
SELECT attribute, value, count(*) AS products, coalesce(sum(n), 0) AS reviews, sum(total) / sum(n) AS avg_rating
FROM pairs LEFT JOIN r USING (parent_asin) GROUP BY 1, 2"""
)

REVIEWER_CATEGORY_PROFILE_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + f""",
categories AS (SELECT DISTINCT parent_asin, {_NORMAL_CATEGORY} AS category FROM kc WHERE main_category IS NOT NULL)
SELECT user_id, category, count(*), count(*) / sum(count(*)) OVER (PARTITION BY user_id), avg(rating)
FROM cr JOIN categories USING (parent_asin) GROUP BY 1, 2"""
)

CATALOG_CATEGORY_NORMALISATION_SQL = f"""
WITH v AS (SELECT {_NORMAL_CATEGORY} AS category, main_category AS variant, count(*) AS n FROM catalog_records GROUP BY 1, 2)
SELECT category, variant, n, sum(n) OVER (PARTITION BY category) FROM v"""

VARIANT_RATING_GAPS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """,
v AS (SELECT parent_asin, asin, count(*) AS n, avg(rating) AS mean FROM cr WHERE asin IS NOT NULL GROUP BY 1, 2)
SELECT v.parent_asin, v.asin, n, mean, count(*), avg(o.rating), mean - avg(o.rating)
FROM v JOIN cr o ON o.parent_asin = v.parent_asin AND o.asin <> v.asin GROUP BY 1, 2, 3, 4"""
)

PRODUCT_FEATURE_DRIFT_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE, _CATALOG_LINES_CTE, _LOGGED_CTE)
    + """,
r AS (
  SELECT parent_asin, count(*) FILTER (old) AS n0, avg(rating) FILTER (old) AS a0, count(*) AS n1, avg(rating) AS a1
  FROM (SELECT parent_asin, rating, true AS old FROM cr UNION ALL SELECT parent_asin, rating, false FROM lr) GROUP BY 1
),
p AS (
  SELECT parent_asin, NOT bool_or(old) AS is_new
  FROM (SELECT parent_asin, true AS old FROM kc UNION ALL SELECT parent_asin, false FROM feed WHERE parent_asin IS NOT NULL) GROUP BY 1
),
f AS (
  SELECT parent_asin, is_new, CASE WHEN is_new THEN 0 ELSE coalesce(n0, 0) END AS n0, CASE WHEN is_new THEN 0 ELSE coalesce(a0, 0) END AS a0,
         coalesce(n1, 0) AS n1, coalesce(a1, 0) AS a1
  FROM p LEFT JOIN r USING (parent_asin)
)
SELECT parent_asin, is_new, n1 - n0, round(a1 - a0, 6), round(n1 * a1 * CAST(0.01 AS DOUBLE) - n0 * a0 * CAST(0.01 AS DOUBLE), 6) FROM f"""
)

RATING_SHIFT_POINTS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """,
m AS (SELECT parent_asin, timestamp, count(*) AS n, sum(CAST(rating AS DOUBLE)) AS total FROM cr WHERE timestamp > 0 GROUP BY 1, 2),
s AS (
  SELECT parent_asin, timestamp, sum(n) OVER before AS b, sum(total) OVER before / sum(n) OVER before AS rb,
         sum(n) OVER rest AS a, sum(total) OVER rest / sum(n) OVER rest AS ra
  FROM m WINDOW before AS (PARTITION BY parent_asin ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                rest AS (PARTITION BY parent_asin ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT parent_asin, timestamp, b, rb, a, ra, round(abs(ra - rb) * sqrt(b * a / (b + a)), 6) AS strength FROM s
WHERE b IS NOT NULL AND strength > 0
QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY strength DESC, timestamp) = 1"""
)

TRUSTED_PRODUCT_RATINGS_SQL = _with(_CLEAN_REVIEWS_CTE, "\nw0 AS (SELECT DISTINCT user_id, CAST(1 AS DOUBLE) AS w FROM cr)") + "".join(
    f""",
t{i} AS (SELECT parent_asin, count(*) AS n, avg(rating) AS mean, sum(w * rating) / sum(w) AS trusted FROM cr JOIN w{i} USING (user_id) GROUP BY 1),
w{i + 1} AS (SELECT user_id, 1 / (1 + avg((rating - trusted) ** 2)) AS w FROM cr JOIN t{i} USING (parent_asin) GROUP BY 1)"""
    for i in range(10)
) + "\nSELECT * FROM t9"

COLLECTOR_LOG_MERGE_SQL = f"""
WITH j AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM review_log_lines),
f AS (SELECT received_at, file_name, line_no, {_review_field_casts("j")} FROM j WHERE json_type(j) = 'OBJECT'),
g AS (
  SELECT min(ROW(received_at, file_name, line_no)) AS first, count(*) AS deliveries,
         rating, title, text, asin, parent_asin, user_id, timestamp, verified_purchase, helpful_vote
  FROM f WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating BETWEEN 1.0 AND 5.0 GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first), first[1], first[2], first[3], * EXCLUDE (first) FROM g"""

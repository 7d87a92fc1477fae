"""Plain SQL statements of what several queries return, for cross-checking.

Each constant is a standalone SELECT over the landing tables registered as
views under their own names (``review_records``, ``catalog_records``,
``review_lines``, ``catalog_lines``). They are written for DuckDB and used by
the tests to compare the Spark jobs against an independent engine. They share
the clean-review and kept-catalogue definitions below.
"""

# Clean reviews: defaults, the validity test at single precision, UTC day.
_CLEAN_REVIEWS_CTE = r"""
norm AS (
  SELECT coalesce(CAST(rating AS FLOAT), CAST(0.0 AS FLOAT)) AS rating,
         coalesce(title, '') AS title, coalesce(text, '') AS text,
         asin, parent_asin, user_id,
         CAST(coalesce(timestamp, 0) AS BIGINT) AS timestamp,
         coalesce(verified_purchase, false) AS verified_purchase,
         CAST(coalesce(helpful_vote, 0) AS INTEGER) AS helpful_vote,
         received_at
  FROM review_records
),
cr AS (
  SELECT rating, title, text, asin, parent_asin, user_id, timestamp, verified_purchase, helpful_vote,
         CASE WHEN timestamp > 0 THEN DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER)
              ELSE DATE '1970-01-01' END AS review_date
  FROM norm
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating >= 1.0 AND rating <= 5.0
)"""

# Kept catalogue rows: price converts, key present; typed columns and price_clean.
_KEPT_CATALOG_CTE = r"""
loaded AS (
  SELECT main_category, title,
         coalesce(CAST(average_rating AS FLOAT), CAST(0.0 AS FLOAT)) AS average_rating,
         coalesce(CAST(rating_number AS INTEGER), 0) AS rating_number,
         coalesce(CAST(regexp_replace(price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS FLOAT),
                  CAST(0.0 AS FLOAT)) AS price,
         store, parent_asin,
         coalesce(array_to_string(features, ' '), '') AS features_text,
         coalesce(array_to_string(description, ' '), '') AS description_text
  FROM catalog_records
  WHERE price IS NULL
     OR regexp_matches(regexp_replace(price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                       '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
),
kc AS (
  SELECT *, CASE WHEN price > 0 AND price < 10000 THEN CAST(price AS DOUBLE) ELSE 0.0 END AS price_clean
  FROM loaded WHERE parent_asin IS NOT NULL
)"""

_PRODUCT_STATS_CTE = r"""
ps AS (
  SELECT parent_asin, avg(rating) AS avg_user_rating, count(*) AS review_count,
         avg(helpful_vote) AS avg_helpful_votes,
         avg(CASE WHEN timestamp > 1600000000000 THEN 1.0 ELSE 0.5 END) AS recency_score
  FROM cr GROUP BY parent_asin
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


NORMALIZED_REVIEWS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """
SELECT rating, title, text, asin, parent_asin, user_id, timestamp, verified_purchase, helpful_vote FROM norm"""
)

CLEAN_REVIEWS_SQL = _with(_CLEAN_REVIEWS_CTE) + "\nSELECT * FROM cr"

CLEAN_CATALOG_SQL = (
    _with(_KEPT_CATALOG_CTE)
    + """
SELECT main_category, title, average_rating, rating_number, price, store, parent_asin,
       features_text, description_text, price_clean FROM kc"""
)

PRODUCT_REVIEW_STATS_SQL = _with(_CLEAN_REVIEWS_CTE, _PRODUCT_STATS_CTE) + "\nSELECT * FROM ps"

USER_STATS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """
SELECT user_id, count(*) AS user_review_count, avg(rating) AS user_avg_rating FROM cr GROUP BY user_id"""
)

PRODUCT_FEATURES_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE, _PRODUCT_STATS_CTE)
    + """
SELECT kc.parent_asin, kc.title, kc.main_category, kc.store, kc.average_rating, kc.rating_number, kc.price_clean,
       coalesce(ps.avg_user_rating, 0.0) AS avg_user_rating, coalesce(ps.review_count, 0) AS review_count,
       coalesce(ps.avg_helpful_votes, 0.0) AS avg_helpful_votes, coalesce(ps.recency_score, 0.0) AS recency_score,
       coalesce(ps.review_count, 0) * coalesce(ps.avg_user_rating, 0.0) * CAST(0.01 AS DOUBLE) AS popularity_score
FROM kc LEFT JOIN ps ON kc.parent_asin = ps.parent_asin"""
)

RUN_SUMMARY_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """
SELECT (SELECT count(*) FROM cr) AS reviews_processed, (SELECT count(*) FROM kc) AS products_processed,
       (SELECT count(*) FROM kc) AS feature_rows"""
)

CLEANING_AUDIT_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """
SELECT 'reviews' AS input_name, (SELECT count(*) FROM norm) AS loaded, (SELECT count(*) FROM cr) AS kept,
       (SELECT count(*) FROM norm) - (SELECT count(*) FROM cr) AS removed, CAST(0 AS BIGINT) AS malformed
UNION ALL
SELECT 'metadata', (SELECT count(*) FROM loaded), (SELECT count(*) FROM kc),
       (SELECT count(*) FROM loaded) - (SELECT count(*) FROM kc),
       (SELECT count(*) FROM catalog_records) - (SELECT count(*) FROM loaded)"""
)

PRODUCT_TEXT_SQL = (
    _with(_KEPT_CATALOG_CTE)
    + """
SELECT parent_asin, concat_ws(' ', title, features_text, description_text) AS combined_text FROM kc"""
)

CATEGORY_STORE_ROLLUP_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """,
paired AS (SELECT kc.main_category, kc.store, kc.parent_asin, cr.rating FROM cr JOIN kc ON cr.parent_asin = kc.parent_asin)
SELECT CASE grouping(main_category, store) WHEN 0 THEN 'category_store' WHEN 1 THEN 'category' ELSE 'all' END AS level,
       main_category, store, count(DISTINCT parent_asin) AS products, count(*) AS reviews, avg(rating) AS avg_rating
FROM paired GROUP BY ROLLUP (main_category, store)"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """,
cand AS (SELECT DISTINCT main_category, parent_asin FROM kc),
st AS (SELECT parent_asin, count(*) AS n, avg(rating) AS a FROM cr GROUP BY parent_asin),
scored AS (
  SELECT c.main_category, c.parent_asin, coalesce(st.n, 0) AS review_count,
         coalesce(st.n, 0) * coalesce(st.a, 0.0) * CAST(0.01 AS DOUBLE) AS popularity_score
  FROM cand c LEFT JOIN st ON c.parent_asin = st.parent_asin
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY main_category ORDER BY popularity_score DESC, parent_asin ASC) AS rank
  FROM scored
)
SELECT main_category, CAST(rank AS INTEGER) AS rank, parent_asin, popularity_score, review_count
FROM ranked WHERE rank <= 10"""
)

MOST_HELPFUL_REVIEWS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY helpful_vote DESC, timestamp DESC,
                               user_id ASC, text ASC, rating DESC, title ASC) AS rank
  FROM cr
)
SELECT parent_asin, CAST(rank AS INTEGER) AS rank, user_id, timestamp, helpful_vote, rating, title, text
FROM ranked WHERE rank <= 3"""
)

PRICE_BAND_STATS_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """,
st AS (SELECT parent_asin, count(*) AS n, avg(rating) AS a FROM cr GROUP BY parent_asin),
rows_ AS (
  SELECT CASE WHEN price_clean = 0.0 THEN 'none' WHEN price_clean <= 10 THEN '0-10'
              WHEN price_clean <= 25 THEN '10-25' WHEN price_clean <= 50 THEN '25-50'
              WHEN price_clean <= 100 THEN '50-100' ELSE '100+' END AS band, st.n, st.a
  FROM kc LEFT JOIN st ON kc.parent_asin = st.parent_asin
)
SELECT band, count(*) AS catalogue_rows, count(n) AS reviewed_rows, coalesce(sum(n), 0) AS reviews,
       avg(a) AS avg_user_rating
FROM rows_ GROUP BY band"""
)

STORE_SUMMARY_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """,
keys AS (SELECT DISTINCT store, parent_asin FROM kc),
rev AS (
  SELECT k.store, count(cr.rating) AS reviews, avg(cr.rating) AS avg_rating
  FROM keys k LEFT JOIN cr ON k.parent_asin = cr.parent_asin GROUP BY k.store
),
prod AS (
  SELECT store, count(DISTINCT parent_asin) AS products,
         avg(CASE WHEN price_clean > 0 THEN price_clean END) AS mean_price
  FROM kc GROUP BY store
)
SELECT prod.store, prod.products, rev.reviews, rev.avg_rating, prod.mean_price
FROM prod JOIN rev ON prod.store IS NOT DISTINCT FROM rev.store"""
)

PRODUCT_RATING_HISTOGRAM_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """,
h AS (SELECT parent_asin, rating, count(*) AS reviews FROM cr GROUP BY parent_asin, rating)
SELECT parent_asin, rating, reviews, reviews / sum(reviews) OVER (PARTITION BY parent_asin) AS share FROM h"""
)

MONTHLY_PRODUCT_TREND_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """,
m AS (
  SELECT parent_asin, date_trunc('month', review_date)::DATE AS month, count(*) AS reviews, avg(rating) AS avg_rating
  FROM cr GROUP BY 1, 2
)
SELECT parent_asin, month, reviews, avg_rating,
       sum(reviews) OVER (PARTITION BY parent_asin ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_reviews
FROM m"""
)

VERIFIED_RATING_GAP_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """,
g AS (
  SELECT parent_asin, count(*) FILTER (WHERE verified_purchase) AS verified_reviews,
         count(*) FILTER (WHERE NOT verified_purchase) AS unverified_reviews,
         avg(rating) FILTER (WHERE verified_purchase) AS verified_avg,
         avg(rating) FILTER (WHERE NOT verified_purchase) AS unverified_avg
  FROM cr GROUP BY parent_asin
)
SELECT *, verified_avg - unverified_avg AS gap FROM g WHERE verified_reviews > 0 AND unverified_reviews > 0"""
)

CATALOG_VS_REVIEW_RATING_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """,
st AS (SELECT parent_asin, count(*) AS n, avg(rating) AS a FROM cr GROUP BY parent_asin)
SELECT kc.parent_asin, kc.average_rating, kc.rating_number, st.a AS avg_user_rating, st.n AS review_count,
       st.a - CAST(kc.average_rating AS DOUBLE) AS rating_diff
FROM kc JOIN st ON kc.parent_asin = st.parent_asin"""
)

USER_RATING_DEVIATION_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """,
pm AS (SELECT parent_asin, avg(rating) AS m FROM cr GROUP BY parent_asin)
SELECT user_id, count(*) AS reviews, avg(CAST(rating AS DOUBLE) - pm.m) AS mean_deviation,
       count(DISTINCT cr.parent_asin) AS products
FROM cr JOIN pm ON cr.parent_asin = pm.parent_asin GROUP BY user_id"""
)

USER_REVIEW_SPAN_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """
SELECT user_id, min(review_date) AS first_date, max(review_date) AS last_date,
       CAST(max(review_date) - min(review_date) AS INTEGER) AS span_days,
       count(DISTINCT review_date) AS active_days, count(DISTINCT parent_asin) AS products
FROM cr GROUP BY user_id"""
)

DAILY_REVIEW_COUNTS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """
SELECT review_date, count(*) AS reviews, count(DISTINCT user_id) AS users, count(DISTINCT parent_asin) AS products,
       avg(rating) AS avg_rating
FROM cr GROUP BY review_date"""
)

UNREVIEWED_PRODUCTS_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """
SELECT parent_asin, title, main_category, price_clean FROM kc
WHERE parent_asin NOT IN (SELECT parent_asin FROM cr)"""
)

ORPHAN_REVIEWS_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """
SELECT parent_asin, count(*) AS review_count, count(DISTINCT user_id) AS user_count
FROM cr WHERE parent_asin NOT IN (SELECT parent_asin FROM kc) GROUP BY parent_asin"""
)

REVIEW_REDELIVERIES_SQL = """
SELECT user_id, parent_asin, timestamp, received_at, count(*) AS copies
FROM review_records
GROUP BY rating, title, text, asin, parent_asin, user_id, timestamp, verified_purchase, helpful_vote, received_at
HAVING count(*) >= 2"""

DEDUP_REVIEW_EDITS_SQL = """
WITH v AS (
  SELECT user_id, parent_asin, coalesce(timestamp, 0) AS timestamp, CAST(rating AS FLOAT) AS rating, title, text,
         asin, verified_purchase, helpful_vote, received_at
  FROM review_records
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL
    AND CAST(rating AS FLOAT) >= 1.0 AND CAST(rating AS FLOAT) <= 5.0
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, parent_asin, timestamp
                               ORDER BY received_at DESC, rating DESC, text DESC NULLS LAST,
                                        title DESC NULLS LAST, asin DESC NULLS LAST,
                                        verified_purchase DESC NULLS LAST, helpful_vote DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id, parent_asin, timestamp) AS versions
  FROM v
)
SELECT user_id, parent_asin, timestamp, rating, title, text, asin, verified_purchase, helpful_vote, received_at, versions
FROM r WHERE rn = 1"""

SUSPECT_TIMESTAMPS_SQL = """
SELECT CASE WHEN timestamp IS NULL THEN 'null' WHEN timestamp = 0 THEN 'zero' WHEN timestamp < 0 THEN 'negative'
            WHEN timestamp < 100000000000 THEN 'seconds' WHEN timestamp > epoch_ms(received_at) THEN 'future'
            WHEN epoch_ms(received_at) - timestamp > 2592000000 THEN 'late' ELSE 'ok' END AS category,
       count(*) AS reviews
FROM review_records GROUP BY 1"""

CATALOG_DUPLICATE_KEYS_SQL = """
WITH v AS (
  SELECT parent_asin, count(*) AS n FROM catalog_records WHERE parent_asin IS NOT NULL
  GROUP BY parent_asin, main_category, title, average_rating, rating_number, price, store, features, description,
           categories, details
)
SELECT parent_asin, sum(n) AS row_count, count(*) AS distinct_versions, count(*) = 1 AS identical
FROM v GROUP BY parent_asin HAVING sum(n) >= 2"""

FEATURE_OUTPUT_CHECKS_SQL = """
SELECT check_name, CAST(violations AS BIGINT) AS violations
FROM (VALUES ('counts_balance', 0), ('user_counts_sum', 0), ('one_row_per_catalogue_row', 0),
             ('recency_range', 0), ('popularity_formula', 0)) AS t(check_name, violations)"""

CO_REVIEWED_PRODUCTS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """,
e AS (SELECT DISTINCT user_id, parent_asin FROM cr WHERE user_id <> '')
SELECT a.parent_asin AS product_a, b.parent_asin AS product_b, count(*) AS shared_users
FROM e a JOIN e b ON a.user_id = b.user_id AND a.parent_asin < b.parent_asin
GROUP BY 1, 2 HAVING count(*) >= 3"""
)


# Hashed text features. Tokens: Java-style lower-casing (İ becomes i + U+0307, a
# word-final capital sigma becomes ς), trailing white space removed, split at each
# of [ \t\n\x0B\f\r]. Buckets: signed MurmurHash3 x86-32, seed 42, over the UTF-8
# bytes, non-negative remainder by 1000, written out with 32-bit masked arithmetic.
_MASK = "4294967295"


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) & {_MASK}) | (({x}) >> {32 - r})"


def _mul(x: str, c: str) -> str:
    return f"((({x}) * {c}) & {_MASK})"


def _mix_word(k: str) -> str:
    return _mul(_rotl(_mul(k, "3432918353"), 15), "461845907")


def _mix_state(h: str, k: str) -> str:
    return f"(({_mul(_rotl(f'xor({h}, {_mix_word(k)})', 13), '5')} + 3864292196) & {_MASK})"


def _finish(h: str) -> str:
    h1 = f"xor({h}, ({h}) >> 16)"
    h2 = _mul(h1, "2246822507")
    h3 = f"xor({h2}, ({h2}) >> 13)"
    h4 = _mul(h3, "3266489909")
    return f"xor({h4}, ({h4}) >> 16)"


_PADDED_HEX = "(hex(encode(tok)) || '00000000')"
_WORDS = (
    "list_transform(range(octet_length(encode(tok)) // 4 + 1), lambda i: ('0x' || "
    f"substr({_PADDED_HEX}, i*8+7, 2) || substr({_PADDED_HEX}, i*8+5, 2) || "
    f"substr({_PADDED_HEX}, i*8+3, 2) || substr({_PADDED_HEX}, i*8+1, 2))::UBIGINT)"
)
_BODY = f"list_reduce(list_prepend(42::UBIGINT, ws[1:len(ws)-1]), lambda acc, k: {_mix_state('acc', 'k')})"
_UNSIGNED = _finish(f"xor(xor(h0, {_mix_word('ws[len(ws)]')}), octet_length(encode(tok))::UBIGINT)")

_TOKEN_CTES = (
    _KEPT_CATALOG_CTE
    + r""",
txt AS (
  SELECT row_number() OVER () AS rid, parent_asin, title,
         concat_ws(' ', title, features_text, description_text) AS t
  FROM kc
),
low AS (
  SELECT rid, parent_asin, title,
         lower(regexp_replace(replace(t, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS l
  FROM txt
),
tk AS (
  SELECT rid, parent_asin, title,
         CASE WHEN length(l) > 0 AND length(regexp_replace(l, '[ \t\n\x0B\f\r]+$', '')) = 0 THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(l, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS toks
  FROM low
),
pos AS (
  SELECT rid, parent_asin, unnest(toks) AS tok, unnest(generate_series(0, len(toks) - 1)) AS position FROM tk
),
w AS (SELECT DISTINCT tok FROM pos),
wd AS (SELECT tok, """
    + _WORDS
    + """ AS ws FROM w),
hs AS (SELECT tok, ws, """
    + _BODY
    + """ AS h0 FROM wd),
bk AS (
  SELECT tok, (((CASE WHEN hu >= 2147483648 THEN hu::BIGINT - 4294967296 ELSE hu::BIGINT END) % 1000) + 1000) % 1000
         AS bucket
  FROM (SELECT tok, """
    + _UNSIGNED
    + """ AS hu FROM hs)
),
cells AS (
  SELECT pos.rid, pos.parent_asin, CAST(bk.bucket AS INTEGER) AS bucket, CAST(count(*) AS DOUBLE) AS term_count
  FROM pos JOIN bk ON pos.tok = bk.tok GROUP BY 1, 2, 3
),
idf AS (
  SELECT bucket, count(*) AS df, ln(((SELECT count(*) FROM kc) + 1.0) / (count(*) + 1.0)) AS idf
  FROM cells GROUP BY bucket
),
tfidf AS (
  SELECT cells.rid, cells.parent_asin, cells.bucket, cells.term_count * idf.idf AS weight
  FROM cells JOIN idf ON cells.bucket = idf.bucket
)"""
)

TOKENIZE_PRODUCT_TEXT_SQL = (
    _with(_TOKEN_CTES) + "\nSELECT parent_asin, CAST(position AS INTEGER) AS position, tok AS token FROM pos"
)

HASHED_TERM_COUNTS_SQL = _with(_TOKEN_CTES) + "\nSELECT parent_asin, bucket, term_count FROM cells"

IDF_WEIGHTS_SQL = _with(_TOKEN_CTES) + "\nSELECT bucket, df, idf FROM idf"

TFIDF_VECTORS_SQL = _with(_TOKEN_CTES) + "\nSELECT parent_asin, bucket, weight FROM tfidf"

TOP_DOCUMENT_TERMS_SQL = (
    _with(_TOKEN_CTES)
    + """,
docs AS (SELECT tok AS token, count(DISTINCT rid) AS documents FROM pos GROUP BY tok)
SELECT token, documents, CAST(row_number() OVER (ORDER BY documents DESC, token ASC) AS INTEGER) AS rank
FROM docs ORDER BY documents DESC, token ASC LIMIT 100"""
)

JOIN_TEXT_FEATURES_SQL = (
    _with(_TOKEN_CTES)
    + """,
vec AS (
  SELECT tk.rid, tk.parent_asin, count(tfidf.bucket) AS cells, coalesce(sum(tfidf.weight), 0.0) AS weight_sum
  FROM tk LEFT JOIN tfidf ON tk.rid = tfidf.rid GROUP BY tk.rid, tk.parent_asin
)
SELECT tk.parent_asin, tk.title, CAST(vec.cells AS INTEGER) AS cells, vec.weight_sum
FROM tk LEFT JOIN vec ON tk.parent_asin = vec.parent_asin"""
)


# Raw review feed. A line loads when it has a non-space character; a line that is
# not a JSON object loads with every field absent. Scalars are read as their JSON
# text; integers convert from integer text or truncate from a decimal.
def _review_field_casts(j: str) -> str:
    def raw(name: str) -> str:
        return f"json_extract_string({j}, '$.{name}')"

    def integral(name: str, sql_type: str) -> str:
        r = raw(name)
        return (
            f"CASE WHEN {r} IS NULL THEN 0 WHEN regexp_matches(trim({r}), '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST(trim({r}) AS {sql_type}) ELSE TRY_CAST(trunc(TRY_CAST({r} AS DOUBLE)) AS {sql_type}) END"
        )

    return f"""
    CAST(CASE WHEN {raw('rating')} IS NULL THEN 0.0 ELSE TRY_CAST({raw('rating')} AS FLOAT) END AS FLOAT) AS rating,
    coalesce({raw('title')}, '') AS title,
    coalesce({raw('text')}, '') AS text,
    {raw('asin')} AS asin,
    {raw('parent_asin')} AS parent_asin,
    {raw('user_id')} AS user_id,
    CAST({integral('timestamp', 'BIGINT')} AS BIGINT) AS timestamp,
    CASE WHEN {raw('verified_purchase')} IS NULL THEN false
         ELSE TRY_CAST({raw('verified_purchase')} AS BOOLEAN) END AS verified_purchase,
    CAST({integral('helpful_vote', 'INTEGER')} AS INTEGER) AS helpful_vote"""


_REVIEW_LINES_CTE = (
    r"""
rl AS (
  SELECT line_no, value,
         CASE WHEN json_valid(value) THEN value END AS j0
  FROM review_lines
),
rlj AS (
  SELECT line_no, value, regexp_matches(value, '[^ \t\n\x0B\f\r]') AS has_content,
         CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j
  FROM rl
),
rparsed AS (
  SELECT line_no, value, has_content, j IS NOT NULL AS is_object, """
    + _review_field_casts("j")
    + """
  FROM rlj
)"""
)

SCAN_REVIEWS_JSONL_SQL = (
    _with(_REVIEW_LINES_CTE)
    + """
SELECT line_no, rating, title, text, asin, parent_asin, user_id, timestamp, verified_purchase, helpful_vote
FROM rparsed WHERE has_content"""
)

QUARANTINE_REVIEW_LINES_SQL = (
    _with(_REVIEW_LINES_CTE)
    + """
SELECT line_no, value,
       CASE WHEN NOT has_content THEN 'blank' WHEN NOT is_object THEN 'malformed'
            WHEN user_id IS NULL THEN 'no_user' WHEN parent_asin IS NULL THEN 'no_product' ELSE 'bad_rating' END AS reason
FROM rparsed
WHERE NOT (has_content AND is_object AND user_id IS NOT NULL AND parent_asin IS NOT NULL
           AND rating IS NOT NULL AND rating >= 1.0 AND rating <= 5.0)"""
)

_FEED_REVIEWS_CTE = (
    _REVIEW_LINES_CTE
    + """,
fr AS (
  SELECT * FROM rparsed
  WHERE has_content AND user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating >= 1.0 AND rating <= 5.0
)"""
)

REVIEW_FEED_STREAM_INGEST_SQL = (
    _with(_FEED_REVIEWS_CTE)
    + """
SELECT line_no, rating, title, text, asin, parent_asin, user_id, timestamp, verified_purchase, helpful_vote,
       CASE WHEN timestamp > 0 THEN DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER)
            ELSE DATE '1970-01-01' END AS review_date
FROM fr"""
)

INCREMENTAL_PRODUCT_STATS_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _FEED_REVIEWS_CTE)
    + """,
allr AS (SELECT parent_asin, rating, helpful_vote, timestamp FROM cr
         UNION ALL SELECT parent_asin, rating, helpful_vote, timestamp FROM fr)
SELECT parent_asin, count(*) AS review_count, avg(rating) AS avg_user_rating, avg(helpful_vote) AS avg_helpful_votes,
       avg(CASE WHEN timestamp > 1600000000000 THEN 1.0 ELSE 0.5 END) AS recency_score
FROM allr GROUP BY parent_asin"""
)

INCREMENTAL_USER_STATS_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _FEED_REVIEWS_CTE)
    + """,
allr AS (SELECT user_id, rating FROM cr UNION ALL SELECT user_id, rating FROM fr)
SELECT user_id, count(*) AS user_review_count, avg(rating) AS user_avg_rating FROM allr GROUP BY user_id"""
)

REVIEW_FEED_MERGE_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _FEED_REVIEWS_CTE)
    + """,
allr AS (
  SELECT rating, title, text, asin, parent_asin, user_id, timestamp, verified_purchase, helpful_vote,
         false AS from_feed, NULL::BIGINT AS line_no, received_at
  FROM norm WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating >= 1.0 AND rating <= 5.0
  UNION ALL
  SELECT rating, title, text, asin, parent_asin, user_id, timestamp, verified_purchase, helpful_vote,
         true, line_no, NULL FROM fr
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, parent_asin, timestamp
                               ORDER BY from_feed DESC, line_no DESC NULLS LAST, received_at DESC NULLS LAST,
                                        rating DESC, text DESC, title DESC, asin DESC NULLS LAST,
                                        helpful_vote DESC, verified_purchase DESC) AS rn
  FROM allr
)
SELECT rating, title, text, asin, parent_asin, user_id, timestamp, verified_purchase, helpful_vote, from_feed
FROM ranked WHERE rn = 1"""
)


# Raw catalogue feed: numbers are JSON numbers or decimal text (rating_number a
# JSON number or integer text), lists are JSON arrays; absent strings take the
# placeholders and explicit nulls stay NULL.
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_TRIM = r"regexp_replace({x}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _catalog_fields(j: str) -> str:
    def raw(name: str) -> str:
        return f"json_extract_string({j}, '$.{name}')"

    def typ(name: str) -> str:
        return f"json_type({j}, '$.{name}')"

    def placeholder(name: str, default: str) -> str:
        return f"CASE WHEN list_contains(json_keys({j}), '{name}') THEN {raw(name)} ELSE '{default}' END"

    def number(name: str) -> str:
        return f"coalesce(TRY_CAST({_trim(raw(name))} AS FLOAT), CAST(0.0 AS FLOAT))"

    def text(name: str) -> str:
        return f"coalesce(array_to_string(CASE WHEN {typ(name)} = 'ARRAY' THEN json_extract_string({j}, '$.{name}[*]') END, ' '), '')"

    numeric_types = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
    return f"""
    {raw('average_rating')} IS NULL OR regexp_matches({_trim(raw('average_rating'))}, {_DECIMAL}) AS avg_ok,
    {raw('price')} IS NULL OR regexp_matches({_trim(raw('price'))}, {_DECIMAL}) AS price_ok,
    {raw('rating_number')} IS NULL OR {typ('rating_number')} IN {numeric_types}
      OR regexp_matches({_trim(raw('rating_number'))}, '^[+-]?[0-9]+$') AS number_ok,
    ({raw('features')} IS NULL OR {typ('features')} = 'ARRAY')
      AND ({raw('description')} IS NULL OR {typ('description')} = 'ARRAY') AS lists_ok,
    {placeholder('main_category', 'Unknown')} AS main_category,
    {placeholder('title', 'Unknown Product')} AS title,
    {number('average_rating')} AS average_rating,
    coalesce(CASE WHEN {typ('rating_number')} IN {numeric_types}
                  THEN TRY_CAST(trunc(TRY_CAST({raw('rating_number')} AS DOUBLE)) AS INTEGER)
                  ELSE TRY_CAST({_trim(raw('rating_number'))} AS INTEGER) END, 0) AS rating_number,
    {number('price')} AS price,
    {placeholder('store', 'Unknown Store')} AS store,
    {raw('parent_asin')} AS parent_asin,
    {text('features')} AS features_text,
    {text('description')} AS description_text"""


_CATALOG_LINES_CTE = (
    r"""
cl0 AS (
  SELECT line_no, value, regexp_matches(value, '[^ \t\n\x0B\f\r]') AS has_content,
         CASE WHEN json_valid(value) THEN value END AS j0
  FROM catalog_lines
),
cl1 AS (SELECT line_no, value, has_content, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM cl0),
cparsed AS (
  SELECT line_no, value, has_content, j IS NOT NULL AS is_object, """
    + _catalog_fields("j")
    + """
  FROM cl1
),
creason AS (
  SELECT *, CASE WHEN NOT has_content THEN 'blank' WHEN NOT is_object THEN 'malformed'
                 WHEN NOT (avg_ok AND price_ok AND number_ok) THEN 'bad_number'
                 WHEN NOT lists_ok THEN 'bad_list' WHEN parent_asin IS NULL THEN 'no_key' END AS reason
  FROM cparsed
),
feed AS (SELECT * FROM creason WHERE reason IS NULL OR reason = 'no_key')"""
)

PARSE_CATALOG_LINES_SQL = (
    _with(_CATALOG_LINES_CTE)
    + """
SELECT line_no, main_category, title, average_rating, rating_number, price, store, parent_asin,
       features_text, description_text FROM feed"""
)

QUARANTINE_CATALOG_LINES_SQL = (
    _with(_CATALOG_LINES_CTE) + "\nSELECT line_no, value, reason FROM creason WHERE reason IS NOT NULL"
)

_UPSERTED_CATALOG_CTE = (
    _KEPT_CATALOG_CTE
    + ","
    + _CATALOG_LINES_CTE
    + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY line_no DESC) AS rn
    FROM feed WHERE parent_asin IS NOT NULL
  ) WHERE rn = 1
),
upserted AS (
  SELECT parent_asin, main_category, title, average_rating, rating_number, price, store, features_text,
         description_text, price_clean, false AS from_feed
  FROM kc WHERE parent_asin NOT IN (SELECT parent_asin FROM latest)
  UNION ALL
  SELECT parent_asin, main_category, title, average_rating, rating_number, price, store, features_text,
         description_text, CASE WHEN price > 0 AND price < 10000 THEN CAST(price AS DOUBLE) ELSE 0.0 END, true
  FROM latest
)"""
)

CATALOG_FEED_UPSERT_SQL = _with(_UPSERTED_CATALOG_CTE) + "\nSELECT * FROM upserted"

CATALOG_CHANGE_LOG_SQL = (
    _with(_KEPT_CATALOG_CTE + "," + _CATALOG_LINES_CTE)
    + """,
cmp AS (
  SELECT f.line_no, f.parent_asin,
         max(CASE WHEN f.average_rating IS DISTINCT FROM k.average_rating THEN 1 ELSE 0 END) AS average_rating,
         max(CASE WHEN f.description_text IS DISTINCT FROM k.description_text THEN 1 ELSE 0 END) AS description_text,
         max(CASE WHEN f.features_text IS DISTINCT FROM k.features_text THEN 1 ELSE 0 END) AS features_text,
         max(CASE WHEN f.main_category IS DISTINCT FROM k.main_category THEN 1 ELSE 0 END) AS main_category,
         max(CASE WHEN f.price IS DISTINCT FROM k.price THEN 1 ELSE 0 END) AS price,
         max(CASE WHEN f.rating_number IS DISTINCT FROM k.rating_number THEN 1 ELSE 0 END) AS rating_number,
         max(CASE WHEN f.store IS DISTINCT FROM k.store THEN 1 ELSE 0 END) AS store,
         max(CASE WHEN f.title IS DISTINCT FROM k.title THEN 1 ELSE 0 END) AS title
  FROM feed f JOIN kc k ON f.parent_asin = k.parent_asin
  GROUP BY f.line_no, f.parent_asin
)
SELECT line_no, parent_asin,
       list_filter(['average_rating', 'description_text', 'features_text', 'main_category', 'price',
                    'rating_number', 'store', 'title'],
                   lambda n, i: [average_rating, description_text, features_text, main_category, price,
                                 rating_number, store, title][i] = 1) AS changed_fields
FROM cmp"""
)

FEATURE_TABLES_INCREMENTAL_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _UPSERTED_CATALOG_CTE, _FEED_REVIEWS_CTE)
    + """,
allr AS (SELECT parent_asin, rating, helpful_vote, timestamp FROM cr
         UNION ALL SELECT parent_asin, rating, helpful_vote, timestamp FROM fr),
st AS (
  SELECT parent_asin, count(*) AS n, avg(rating) AS a, avg(helpful_vote) AS hv,
         avg(CASE WHEN timestamp > 1600000000000 THEN 1.0 ELSE 0.5 END) AS rs
  FROM allr GROUP BY parent_asin
)
SELECT u.parent_asin, coalesce(st.n, 0) AS review_count, coalesce(st.a, 0.0) AS avg_user_rating,
       coalesce(st.hv, 0.0) AS avg_helpful_votes, coalesce(st.rs, 0.0) AS recency_score,
       coalesce(st.n, 0) * coalesce(st.a, 0.0) * CAST(0.01 AS DOUBLE) AS popularity_score
FROM upserted u LEFT JOIN st ON u.parent_asin = st.parent_asin"""
)

DAILY_COUNTS_WITH_LATENESS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """,
c AS (
  SELECT parent_asin, DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER) AS review_day, received_at
  FROM norm
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating >= 1.0 AND rating <= 5.0 AND timestamp > 0
)
SELECT parent_asin, review_day,
       count(*) FILTER (WHERE epoch_ms(received_at) < (timestamp_diff_days + 3) * 86400000) AS on_time,
       count(*) FILTER (WHERE epoch_ms(received_at) >= (timestamp_diff_days + 3) * 86400000) AS late
FROM (SELECT *, CAST(review_day - DATE '1970-01-01' AS BIGINT) AS timestamp_diff_days FROM c)
GROUP BY parent_asin, review_day"""
)

REVIEW_BURST_WINDOWS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """,
c AS (
  SELECT parent_asin, user_id, rating, to_timestamp((epoch_ms(received_at) // 3600000) * 3600) AS window_start
  FROM norm WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating >= 1.0 AND rating <= 5.0
)
SELECT parent_asin, window_start, count(*) AS reviews, count(DISTINCT user_id) AS users, avg(rating) AS avg_rating
FROM c GROUP BY parent_asin, window_start HAVING count(*) >= 5"""
)

SIMILAR_PRODUCTS_BY_TEXT_SQL = (
    _with(_TOKEN_CTES)
    + """,
norms AS (SELECT rid, parent_asin, sqrt(sum(weight * weight)) AS norm FROM tfidf GROUP BY rid, parent_asin),
dots AS (
  SELECT a.rid AS ra, b.rid AS rb, sum(a.weight * b.weight) AS dot
  FROM tfidf a JOIN tfidf b ON a.bucket = b.bucket AND a.parent_asin <> b.parent_asin
  GROUP BY a.rid, b.rid
),
sims AS (
  SELECT na.parent_asin, nb.parent_asin AS neighbor_asin, max(d.dot / (na.norm * nb.norm)) AS similarity
  FROM dots d JOIN norms na ON d.ra = na.rid JOIN norms nb ON d.rb = nb.rid
  WHERE na.norm > 0 AND nb.norm > 0
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY round(similarity, 12) DESC, neighbor_asin) AS rank
  FROM sims WHERE similarity > 0
)
SELECT parent_asin, CAST(rank AS INTEGER) AS rank, neighbor_asin, similarity FROM ranked WHERE rank <= 10"""
)

REVIEWER_PRODUCT_COMPONENTS_SQL = (
    "WITH RECURSIVE"
    + _CLEAN_REVIEWS_CTE
    + """,
e AS (SELECT DISTINCT user_id, parent_asin FROM cr WHERE user_id <> ''),
products AS (SELECT DISTINCT parent_asin FROM cr),
adj AS (SELECT DISTINCT a.parent_asin AS p, b.parent_asin AS q FROM e a JOIN e b ON a.user_id = b.user_id),
reach(p, q) AS (
  SELECT parent_asin, parent_asin FROM products
  UNION
  SELECT reach.p, adj.q FROM reach JOIN adj ON reach.q = adj.p
),
comp AS (SELECT p AS parent_asin, min(q) AS component_id FROM reach GROUP BY p),
sizes AS (SELECT component_id, count(*) AS component_products FROM comp GROUP BY component_id),
users AS (
  SELECT comp.component_id, count(DISTINCT e.user_id) AS component_users
  FROM e JOIN comp ON e.parent_asin = comp.parent_asin GROUP BY comp.component_id
)
SELECT comp.parent_asin, comp.component_id, sizes.component_products, coalesce(users.component_users, 0) AS component_users
FROM comp JOIN sizes ON comp.component_id = sizes.component_id
LEFT JOIN users ON comp.component_id = users.component_id"""
)

FILTER_VALID_REVIEWS_SQL = (
    _with(_CLEAN_REVIEWS_CTE)
    + """
SELECT rating, title, text, asin, parent_asin, user_id, timestamp, verified_purchase, helpful_vote FROM norm
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating >= 1.0 AND rating <= 5.0"""
)

FILTER_KEYED_PRODUCTS_SQL = (
    _with(_KEPT_CATALOG_CTE)
    + """
SELECT main_category, title, average_rating, rating_number, price, store, parent_asin, features_text,
       description_text FROM kc"""
)

CLEAN_PRICE_SQL = _with(_KEPT_CATALOG_CTE) + "\nSELECT parent_asin, price, price_clean FROM kc"

REVIEW_DATE_SQL = _with(_CLEAN_REVIEWS_CTE) + "\nSELECT user_id, parent_asin, timestamp, review_date FROM cr"

FLATTEN_TEXT_ARRAYS_SQL = _with(_KEPT_CATALOG_CTE) + "\nSELECT parent_asin, features_text, description_text FROM kc"

PRODUCT_RECENCY_SCORE_SQL = _with(_CLEAN_REVIEWS_CTE, _PRODUCT_STATS_CTE) + "\nSELECT parent_asin, recency_score FROM ps"

JOIN_REVIEW_STATS_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE, _PRODUCT_STATS_CTE)
    + """
SELECT kc.parent_asin, kc.title, kc.main_category, kc.store, kc.average_rating, kc.rating_number, kc.price_clean,
       ps.avg_user_rating, ps.review_count, ps.avg_helpful_votes, ps.recency_score
FROM kc LEFT JOIN ps ON kc.parent_asin = ps.parent_asin"""
)

POPULARITY_SCORE_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE, _PRODUCT_STATS_CTE)
    + """
SELECT kc.parent_asin, coalesce(ps.review_count, 0) AS review_count, coalesce(ps.avg_user_rating, 0.0) AS avg_user_rating,
       coalesce(ps.review_count, 0) * coalesce(ps.avg_user_rating, 0.0) * CAST(0.01 AS DOUBLE) AS popularity_score
FROM kc LEFT JOIN ps ON kc.parent_asin = ps.parent_asin"""
)

SCAN_METADATA_LINES_SQL = "SELECT line_no, value FROM catalog_lines"

DROP_MALFORMED_METADATA_SQL = _with(_CATALOG_LINES_CTE) + "\nSELECT line_no, value FROM feed"

REVIEW_FEED_FIELD_PROFILE_SQL = (
    _with(_REVIEW_LINES_CTE)
    + """,
keys AS (SELECT DISTINCT line_no, j, unnest(json_keys(j)) AS field FROM rlj WHERE j IS NOT NULL),
typed AS (SELECT field, json_type(j, '$."' || field || '"') AS t FROM keys)
SELECT field, count(*) AS lines_present,
       count(*) FILTER (WHERE t = 'NULL') AS null_count,
       count(*) FILTER (WHERE t = 'VARCHAR') AS string_count,
       count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS number_count,
       count(*) FILTER (WHERE t = 'BOOLEAN') AS boolean_count,
       count(*) FILTER (WHERE t = 'ARRAY') AS array_count,
       count(*) FILTER (WHERE t = 'OBJECT') AS object_count
FROM typed GROUP BY field"""
)


def _feed_token_ctes() -> str:
    """Tokens and buckets of loadable, keyed catalogue feed lines, reusing the catalogue's definitions."""
    return (
        _CATALOG_LINES_CTE
        + r""",
ftxt AS (
  SELECT line_no, parent_asin, concat_ws(' ', title, features_text, description_text) AS t
  FROM feed WHERE parent_asin IS NOT NULL
),
flow AS (
  SELECT line_no, parent_asin,
         lower(regexp_replace(replace(t, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS l
  FROM ftxt
),
ftk AS (
  SELECT line_no, parent_asin,
         CASE WHEN length(l) > 0 AND length(regexp_replace(l, '[ \t\n\x0B\f\r]+$', '')) = 0 THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(l, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS toks
  FROM flow
),
fpos AS (SELECT line_no, parent_asin, unnest(toks) AS tok FROM ftk),
fw AS (SELECT DISTINCT tok FROM fpos),
fwd AS (SELECT tok, """
        + _WORDS
        + """ AS ws FROM fw),
fhs AS (SELECT tok, ws, """
        + _BODY
        + """ AS h0 FROM fwd),
fbk AS (
  SELECT tok, (((CASE WHEN hu >= 2147483648 THEN hu::BIGINT - 4294967296 ELSE hu::BIGINT END) % 1000) + 1000) % 1000
         AS bucket
  FROM (SELECT tok, """
        + _UNSIGNED
        + """ AS hu FROM fhs)
),
fcells AS (
  SELECT fpos.line_no, fpos.parent_asin, CAST(fbk.bucket AS INTEGER) AS bucket, CAST(count(*) AS DOUBLE) AS term_count
  FROM fpos JOIN fbk ON fpos.tok = fbk.tok GROUP BY 1, 2, 3
)"""
    )


TFIDF_FEED_PRODUCTS_SQL = (
    _with(_TOKEN_CTES, _feed_token_ctes())
    + """
SELECT f.line_no, f.parent_asin, f.bucket,
       f.term_count * coalesce(idf.idf, ln((SELECT count(*) FROM kc) + 1.0)) AS weight
FROM fcells f LEFT JOIN idf ON f.bucket = idf.bucket"""
)

STREAM_DEDUP_REVIEWS_SQL = """
WITH RECURSIVE r AS (
  SELECT *, epoch_ms(received_at) AS arr,
         row_number() OVER (PARTITION BY user_id, parent_asin, timestamp
                            ORDER BY received_at, rating DESC NULLS LAST, text DESC NULLS LAST,
                                     title DESC NULLS LAST, asin DESC NULLS LAST,
                                     verified_purchase DESC NULLS LAST, helpful_vote DESC NULLS LAST) AS rn
  FROM review_records
),
chain AS (
  SELECT user_id, parent_asin, timestamp, rn, arr FROM r WHERE rn = 1
  UNION ALL
  SELECT c.user_id, c.parent_asin, c.timestamp, n.rn, n.arr
  FROM chain c
  JOIN r n ON n.user_id IS NOT DISTINCT FROM c.user_id AND n.parent_asin IS NOT DISTINCT FROM c.parent_asin
          AND n.timestamp IS NOT DISTINCT FROM c.timestamp
          AND n.rn = (SELECT min(x.rn) FROM r x
                      WHERE x.user_id IS NOT DISTINCT FROM c.user_id AND x.parent_asin IS NOT DISTINCT FROM c.parent_asin
                        AND x.timestamp IS NOT DISTINCT FROM c.timestamp AND x.arr >= c.arr + 2592000000)
)
SELECT r.rating, r.title, r.text, r.asin, r.parent_asin, r.user_id, r.timestamp, r.verified_purchase, r.helpful_vote,
       r.received_at
FROM r JOIN chain c ON r.user_id IS NOT DISTINCT FROM c.user_id AND r.parent_asin IS NOT DISTINCT FROM c.parent_asin
                   AND r.timestamp IS NOT DISTINCT FROM c.timestamp AND r.rn = c.rn"""

FEATURE_TABLE_ON_DEMAND_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """
SELECT 'reviews' AS table_name, count(*) AS row_count FROM cr
UNION ALL SELECT 'metadata', count(*) FROM kc
UNION ALL SELECT 'product_features', count(*) FROM kc
UNION ALL SELECT 'user_stats', count(DISTINCT user_id) FROM cr
UNION ALL SELECT 'sample_reviews', least(count(*), 1000) FROM cr"""
)

FEATURE_TABLES_WITH_SETTINGS_SQL = (
    _with(_CLEAN_REVIEWS_CTE, _KEPT_CATALOG_CTE)
    + """,
r AS (SELECT * FROM cr WHERE rating BETWEEN 2.0 AND 4.0),
s AS (SELECT parent_asin, sum(CAST(rating AS DOUBLE)) * CAST(0.1 AS DOUBLE) AS popularity FROM r GROUP BY 1)
SELECT (SELECT count(*) FROM r) AS reviews_kept, (SELECT count(DISTINCT user_id) FROM r) AS user_rows, count(*) AS product_rows,
       count(*) FILTER (price > 0 AND price < 50) AS priced_products, CASE WHEN count(*) > 0 THEN 256 END AS vector_width,
       coalesce(sum(popularity), 0.0) AS total_popularity, (SELECT least(count(*), 50) FROM r) AS sample_rows
FROM kc LEFT JOIN s USING (parent_asin)"""
)

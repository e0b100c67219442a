"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant computes one job's result over the tables registered as views
under their names (``articles``, ``article_changes``, ``stop_words``); the
tests compare the Spark jobs with them. Jobs whose meaning depends on
Python's literal rules for tag lists have no SQL statement here.
"""

TABLE_SHAPE_SQL = """
SELECT
    (SELECT count(*) FROM articles)::BIGINT AS row_count,
    (SELECT count(*) FROM information_schema.columns WHERE table_name = 'articles')::INTEGER
        AS column_count
"""

FIRST_ARTICLES_SQL = """
SELECT article_id, title, text, url, authors, tags, published, fetched_at
FROM articles
ORDER BY article_id
LIMIT 5000
"""

DUPLICATE_TEXTS_SQL = """
SELECT
    text,
    list_sort(list(DISTINCT article_id)) AS article_ids,
    count(DISTINCT article_id)::INTEGER AS id_count,
    count(*)::BIGINT AS row_count
FROM articles
WHERE text IS NOT NULL
GROUP BY text
HAVING count(DISTINCT article_id) >= 2
"""

MERGED_ARTICLES_SQL = """
WITH base AS (
    SELECT DISTINCT article_id, title, text, url, authors, tags, published, fetched_at
    FROM articles
),
winner AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY article_id ORDER BY changed_at DESC, change_id DESC
        ) AS pos
        FROM article_changes
    ) WHERE pos = 1
)
SELECT
    coalesce(b.article_id, w.article_id) AS article_id,
    CASE WHEN w.article_id IS NULL THEN b.title ELSE w.title END AS title,
    CASE WHEN w.article_id IS NULL THEN b.text ELSE w.text END AS text,
    b.url,
    b.authors,
    CASE WHEN w.article_id IS NULL THEN b.tags ELSE w.tags END AS tags,
    b.published,
    b.fetched_at,
    w.change_id,
    w.changed_at AS updated_at
FROM base b
FULL OUTER JOIN winner w ON b.article_id = w.article_id
WHERE w.op IS NULL OR w.op = 'upsert'
"""

# Scorable rows (text and tags present) with a row number, and their cleaned
# text: lower-case; map the nine apostrophe variants (U+2018, U+2019, U+201A,
# U+201B, U+00B4, U+02BB, U+02B9, U+02C8, U+2032) to an apostrophe; delete all
# but a-z, the apostrophe and space, tab, LF, VT, FF, CR; collapse whitespace.
_CLEANED_ROWS = r"""
WITH prepared AS (
    SELECT row_number() OVER () AS rid, article_id, text
    FROM articles
    WHERE text IS NOT NULL AND tags IS NOT NULL
),
cleaned AS (
    SELECT rid, article_id, regexp_replace(
        regexp_replace(
            translate(lower(text), '‘’‚‛´ʻʹˈ′', repeat('''', 9)),
            '[^a-z\t\n\v\f\r '']', '', 'g'
        ),
        '[\t\n\v\f\r ]+', ' ', 'g'
    ) AS cleaned
    FROM prepared
)"""

CLEANED_TEXT_SQL = _CLEANED_ROWS + """
SELECT article_id, cleaned FROM cleaned
"""

# Tokens: none for a text of one space; else trailing spaces dropped and the
# text split at each space. Stop words are removed ignoring case, order kept.
_TOKEN_ROWS = _CLEANED_ROWS + """,
split AS (
    SELECT rid, article_id,
        CASE WHEN cleaned = ' ' THEN []::VARCHAR[] ELSE string_split(rtrim(cleaned, ' '), ' ') END
            AS raw
    FROM cleaned
),
positions AS (
    SELECT rid, unnest(raw) AS token, unnest(generate_series(1, len(raw))) AS pos
    FROM split
),
stops AS (SELECT DISTINCT lower(word) AS word FROM stop_words),
kept AS (
    SELECT p.rid, p.token, p.pos
    FROM positions p
    WHERE lower(p.token) NOT IN (SELECT word FROM stops)
),
tokens AS (
    SELECT s.rid, s.article_id,
        coalesce(list(k.token ORDER BY k.pos) FILTER (WHERE k.pos IS NOT NULL), []::VARCHAR[])
            AS tokens
    FROM split s LEFT JOIN kept k ON s.rid = k.rid
    GROUP BY s.rid, s.article_id
)"""

TOKENIZED_ARTICLES_SQL = _TOKEN_ROWS + """
SELECT article_id, tokens FROM tokens
"""

# Copies of an article share its id and text, so each id is counted once.
TERM_COUNTS_SQL = _TOKEN_ROWS + """,
one_copy AS (
    SELECT article_id, any_value(tokens) AS tokens FROM tokens GROUP BY article_id
)
SELECT article_id, token AS word, count(*)::BIGINT AS tf
FROM (SELECT article_id, unnest(tokens) AS token FROM one_copy)
GROUP BY article_id, token
"""

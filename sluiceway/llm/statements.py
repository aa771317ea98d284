"""DuckDB reference queries defining the expected output of corpus reports, assuming unique ids."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, list(line_no) OVER ahead AS numbers, list(line) OVER ahead AS contents,
        list(len(regexp_extract_all(line, '[^\x20\x09-\x0D]+'))) OVER ahead AS words
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, numbers[1] AS first_no, numbers[width] AS last_no, width,
        contents[1:width] AS content, list_sum(words[1:width]) AS n_words
    FROM windows JOIN (VALUES (1), (2), (3)) AS widths (width) ON width <= len(numbers)
), later_runs AS (
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_no) > 1
        AND (width = 3 OR n_words >= 50 OR count(DISTINCT doc_id) OVER (PARTITION BY content) >= 10)
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_no, last_no)) AS line_no, true AS gone
    FROM later_runs
)
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), left(min(line), 0))
        AS text,
    count(line) AS n_lines, count(gone) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS holder
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
    if(holder = page_id, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM payloads
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word
        FROM texts)
    WHERE next_word IS NOT NULL OR n = 1
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

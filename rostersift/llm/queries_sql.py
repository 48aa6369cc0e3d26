"""DuckDB reference versions of the corpus queries expressible in SQL, for tests on small tables."""

from string import ascii_lowercase, ascii_uppercase

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           greatest(len(words) - 4, 1) AS last_start
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text,
                     lead(word, 3) OVER in_text, lead(word, 4) OVER in_text) AS shingle
    FROM places
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= last_start),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM sizes
    UNION
    SELECT other_id, reached_id FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_SEARCH = rf"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id,
                 unnest(regexp_extract_all(
                     translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL),
postings AS (SELECT id AS doc_id, term, tf FROM terms WHERE NOT is_item),
norms AS (
    SELECT doc_id, count(*) OVER () AS n_docs,
           50 + 50 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS norm
    FROM postings GROUP BY doc_id),
impacts AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 20 * norm)) AS impact
    FROM postings JOIN norms USING (doc_id)),
scores AS (
    SELECT id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE is_item GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

DEDUPLICATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM texts),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                              ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)) AS wording
    FROM places),
repeats AS (
    SELECT *, place + 19 <= n_words
              AND row_number() OVER (PARTITION BY wording ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows),
judged AS (
    SELECT doc_id, place, word,
           bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

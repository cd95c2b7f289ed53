"""Unoptimized DuckDB SQL reference implementations of the exact corpus queries."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS digest,
               min(page_id) OVER (PARTITION BY payload) AS first_id
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                   1 + ('0b' || digest[5 * place + 1:5 * place + 5])::INTEGER]
               FOR place IN range(32)], '') AS payload_digest,
           CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
           nullif(first_id, page_id) AS refers_to
    FROM payloads"""

BENCHMARK_LEAKS_SQL = rf"""
    WITH texts AS MATERIALIZED (
        SELECT doc_id, item_id, row_number() OVER () AS text_no,
               regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)),
    runs AS MATERIALIZED (
        SELECT doc_id, item_id, size, start, list(word) OVER (
            PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
        FROM (SELECT doc_id, item_id, text_no, least(len(words), 10) AS size,
                     unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
               string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
        FROM (SELECT d.doc_id, i.item_id, unnest(range(d.start, d.start + i.size)) AS word
              FROM (SELECT doc_id, start, run[:sizes.size] AS run
                    FROM runs, (SELECT DISTINCT size FROM runs WHERE doc_id IS NULL) sizes
                    WHERE doc_id IS NOT NULL) d
              JOIN (FROM runs WHERE doc_id IS NULL AND len(run) = size) i USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
           hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL"""

SHARED_LINES_SQL = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS position
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)),
    keyed AS (
        SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
        FROM lines),
    owners AS (
        SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
        GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < owner) AS n_dropped,
           sha256(coalesce(string_agg(text, chr(10) ORDER BY position)
               FILTER (doc_id = coalesce(owner, doc_id)), '')) AS kept_sha256
    FROM keyed LEFT JOIN owners USING (key) GROUP BY doc_id"""

NEAREST_VECTORS_SQL = """
    WITH cells AS (
        SELECT vec_id, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS cell,
               generate_subscripts(embedding, 1) AS dimension
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT asking.vec_id AS query_id, offered.vec_id,
               sum(asking.cell * offered.cell)::BIGINT AS score
        FROM cells AS asking JOIN cells AS offered USING (dimension)
        WHERE asking.vec_id % 20 = 0 AND asking.vec_id <> offered.vec_id GROUP BY ALL)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 20"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE texts AS MATERIALIZED (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^ \x09-\x0D]+') AS words FROM documents),
    runs AS (
        SELECT doc_id, start, list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
              FROM texts)),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
        FROM runs WHERE len(run) = 5 OR start = 1),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reach.doc_id) AS n_shingles,
           min(reached) AS component_id, doc_id = component_id AS kept
    FROM reach GROUP BY doc_id"""

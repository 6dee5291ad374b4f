"""Brute-force DuckDB reference queries that compute the expected results of some corpus plans."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda first: array_to_string(words[first:first + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY one, other
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
), components AS (
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda first: array_to_string(words[first:first + size - 1], ' '))) AS phrase
    FROM pieces, range(1, 6) sizes(size)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM occurrences GROUP BY lang, size, phrase HAVING count(*) >= 100
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[1:k], ' ') AS first_part,
           array_to_string(words[k + 1:size], ' ') AS rest
    FROM frequent, range(1, 5) places(k) WHERE k < size
), weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, one.a AS l, other.a AS r, n,
           (1000::HUGEINT * cuts.a * n // (one.a::HUGEINT * other.a))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN frequent one ON (one.lang, one.phrase) = (cuts.lang, first_part)
    JOIN frequent other ON (other.lang, other.phrase) = (cuts.lang, rest)
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), inside AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(a) AS host
    FROM frequent, range(1, 6) firsts(first), range(1, 6) lasts(last)
    WHERE first < last AND last <= size AND last - first + 1 < size
    GROUP BY 1, 2
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest LEFT JOIN inside USING (lang, phrase)
WHERE coalesce(host, 0) < a
QUALIFY rank <= 2000
"""

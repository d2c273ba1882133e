"""Reference implementations of two of the queries in DuckDB SQL, written for clarity rather than scale."""

WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS number FROM split
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM numbered
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), common AS (
    SELECT source, content, true AS cut
    FROM lines JOIN sites USING (source)
    WHERE content <> ''
    GROUP BY source, content, pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / pages > 0.02
), rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (WHERE cut IS NULL), '') AS text,
           count(cut) AS lines_dropped
    FROM lines LEFT JOIN common USING (source, content)
    GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(lines_dropped, 0)::INTEGER AS lines_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words FROM documents
), starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS i FROM split
), shingles AS (
    SELECT DISTINCT doc_id, coalesce(array_to_string(words[i:i + 4], ' '), '') AS shingle FROM starts
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE shared.size / (a.size + b.size - shared.size) >= 0.8
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
), classes AS (
    SELECT doc_id, min(reached) AS class_id FROM reach GROUP BY doc_id
)
SELECT doc_id, class_id, count(other) AS n_links
FROM classes LEFT JOIN links USING (doc_id)
GROUP BY doc_id, class_id
"""

"""Reference DuckDB SQL for some of the corpus plans, using brute-force all-pairs comparison."""

_REACHABILITY_CTE = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id),
degrees AS (SELECT id, count(*) AS n_links FROM links GROUP BY id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
),
{_REACHABILITY_CTE}
SELECT id AS vec_id, coalesce(n_links, 0) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN degrees USING (id)
"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
nodes AS (SELECT id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
common AS (
    SELECT a.id, b.id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id != b.id GROUP BY ALL
),
links AS (
    SELECT common.id, other FROM common JOIN nodes a USING (id) JOIN nodes b ON other = b.id
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
),
{_REACHABILITY_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM nodes JOIN components USING (id) LEFT JOIN degrees USING (id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""

"""DuckDB SQL equivalents of the movie plans."""

from tillstream.plans.shared_sql import highlight_sql, tokenize_sql

_FIELDS = ("movie_name", "name", "score", "actor_list")
_DOCUMENT_COLUMNS = ", ".join(("id", *_FIELDS))

# Treat existing documents as puts that precede all requests. Tag each edit with the most recent
# put or delete for its id.
_EDITS = f"""edits AS (
    SELECT *, last_value(nullif(op, 'update') IGNORE NULLS) OVER so_far AS decided_by,
        count(nullif(op, 'update')) OVER so_far AS life_no
    FROM (
        SELECT NULL AS request_no, 'put' AS op, {_DOCUMENT_COLUMNS} FROM movies
        UNION ALL
        SELECT * FROM movie_requests WHERE op IN ('put', 'update', 'delete') AND id IS NOT NULL
    )
    WINDOW so_far AS (PARTITION BY id ORDER BY request_no NULLS FIRST)
)"""

_LAST_VALUES = ", ".join(
    f"last({name} ORDER BY request_no NULLS FIRST) FILTER ({name} IS NOT NULL) AS {name}"
    for name in _FIELDS
)

MOVIE_REQUESTS_APPLY_STREAM = f"""
WITH {_EDITS},
last_life AS (SELECT * FROM edits QUALIFY life_no = max(life_no) OVER (PARTITION BY id))
SELECT id, {_LAST_VALUES} FROM last_life WHERE decided_by = 'put' GROUP BY id
"""

MOVIE_FAILED_UPDATES = f"""
WITH {_EDITS}
SELECT request_no, id FROM edits WHERE op = 'update' AND decided_by IS DISTINCT FROM 'put'
"""

MOVIE_BULK_UPSERT = f"""
WITH puts AS (
    SELECT {_DOCUMENT_COLUMNS} FROM movie_requests WHERE op = 'put' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_no DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM movies), 'replaced', 'created') AS outcome FROM puts
UNION ALL
SELECT *, 'kept' FROM movies WHERE id NOT IN (SELECT id FROM puts)
"""

MOVIE_PARTIAL_UPDATE = f"""
SELECT id, {_LAST_VALUES}, count(request_no) AS updates
FROM (
    SELECT * FROM movies
    UNION ALL BY NAME
    SELECT * FROM movie_requests WHERE op = 'update' AND id IN (SELECT id FROM movies)
)
GROUP BY id
"""

MOVIE_UPDATE_BY_QUERY = """
SELECT * REPLACE (if(movie_name = '未定名', '片名待定', movie_name) AS movie_name),
    movies.movie_name IS NOT DISTINCT FROM '未定名' AS updated
FROM movies
"""

MOVIE_DELETE_BY_ID = """
SELECT * FROM movies m WHERE NOT EXISTS (FROM movie_requests r WHERE op = 'delete' AND r.id = m.id)
"""

MOVIE_GET_BY_ID = """
SELECT request_no, r.id, m.* EXCLUDE (id), m.id IS NOT NULL AS found
FROM movie_requests r LEFT JOIN movies m ON m.id = r.id WHERE op = 'get'
"""

MOVIE_FILTERED_SEARCH = f"""
SELECT id, movie_name, name, score, {highlight_sql("name", "red sea")} AS highlight,
    count(*) OVER () AS total
FROM movies WHERE score >= 5.0 AND list_has_any({tokenize_sql("name")}, ['red', 'sea'])
ORDER BY score DESC, id LIMIT 1
"""

ACTOR_TOP_SCORES = """
WITH roles AS (SELECT DISTINCT id, score, unnest(actor_list).name AS actor FROM movies)
SELECT (row_number() OVER (ORDER BY round(avg(score), 6) DESC, actor))::INTEGER AS rank_no, actor,
    count(*) AS movie_count, avg(score) AS avg_score
FROM roles WHERE actor IS NOT NULL GROUP BY actor HAVING count(score) > 0 QUALIFY rank_no <= 10
"""

MOVIE_LIVE_READS_STREAM = f"""
WITH edited AS ({MOVIE_REQUESTS_APPLY_STREAM}), {_EDITS},
gets AS (SELECT request_no AS asked_no, id FROM movie_requests WHERE op = 'get'),
life_so_far AS (
    SELECT * FROM gets JOIN edits USING (id) WHERE request_no IS NULL OR request_no < asked_no
    QUALIFY life_no = max(life_no) OVER (PARTITION BY asked_no)
),
found AS (
    SELECT asked_no, {_LAST_VALUES}, 1 AS total
    FROM life_so_far WHERE decided_by = 'put' GROUP BY asked_no
)
SELECT 'get' AS kind, asked_no AS request_no, {_DOCUMENT_COLUMNS}, NULL AS highlight,
    coalesce(total, 0) AS total
FROM gets LEFT JOIN found USING (asked_no)
UNION ALL
SELECT 'search', 0, edited.*, highlight, total
FROM ({MOVIE_FILTERED_SEARCH.replace("FROM movies", "FROM edited")}) hits
JOIN edited ON edited.id = hits.id
"""

"""Brute-force DuckDB reference queries that give the expected test output of three corpus jobs."""

REMOVED_BYTES = r"""
WITH texts AS (SELECT doc_id, hex(encode(ifnull(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT doc_id, unnest(range(length(digits) // 2)) AS place,
        unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts),
windows AS (
    SELECT doc_id, place, content[place + 1:place + 200] AS string
    FROM bytes JOIN (SELECT doc_id, unhex(digits) AS content FROM texts) USING (doc_id)
    WHERE place + 200 <= octet_length(content)),
repeats AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY string) > 1),
judged AS (
    SELECT bytes.*, ifnull(bytes.place - repeats.place < 200, false) AS removed
    FROM bytes ASOF LEFT JOIN repeats
        ON bytes.doc_id = repeats.doc_id AND bytes.place >= repeats.place),
runs AS (
    SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM judged)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(ifnull(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

# Requires preceding CTEs `nodes(id)` and `links(a, b)`, with each edge listed in both directions.
_CONNECTED_COMPONENTS_CTES = """
reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

TEXT_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id AS id,
        unnest([array_to_string(words[i:i + 2], ' ')
            FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
nodes AS (
    SELECT doc_id AS id, count(shingle) AS size
    FROM texts LEFT JOIN shingles ON doc_id = shingles.id GROUP BY doc_id),
shared AS (
    SELECT x.id AS a, y.id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)),
{_CONNECTED_COMPONENTS_CTES}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

VECTOR_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE list_bool_and([ifnull(isfinite(value), false) FOR value IN vector])
        AND list_bool_or([value <> 0 FOR value IN vector])),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id <> y.id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.9),
{_CONNECTED_COMPONENTS_CTES}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
    id = component_id AS kept
FROM components"""

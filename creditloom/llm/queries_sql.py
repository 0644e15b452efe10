"""DuckDB reference queries for the corpus jobs, using brute force in place of optimized search."""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# Connected components and node degrees. Expects a symmetric edge list `links (id, other)`.
_COMPONENTS_CTE = """
reached (id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT links.id, reached.other FROM links JOIN reached ON links.other = reached.id
), classes AS (
    SELECT id, min(other) AS class_id FROM reached GROUP BY id
), degrees AS (
    SELECT id, count(*) AS n_links FROM links GROUP BY id
)"""

SHINGLE_SIMILARITY_CLASSES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(lower(text), '\S+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM texts, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS starts (start)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles
), links AS (
    SELECT a.id, b.id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, coalesce(n_links, 0) AS n_links, coalesce(class_id, id) AS class_id,
       coalesce(class_id, id) = id AS kept
FROM texts LEFT JOIN degrees USING (id) LEFT JOIN classes USING (id)
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.id, b.id AS other
    FROM vectors a JOIN vectors b ON a.label = b.label AND a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), {_COMPONENTS_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(class_id, vec_id) AS component_id,
       component_id = vec_id AS kept
FROM embeddings LEFT JOIN degrees ON degrees.id = vec_id LEFT JOIN classes ON classes.id = vec_id
"""

TEXTS_WITHOUT_REPEATED_WINDOWS = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER own AS last_line,
           [content, lead(content) OVER own, lead(content, 2) OVER own] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM later
        WHERE later.doc_id = lines.doc_id AND number BETWEEN first_line AND last_line
    ) AS removed
    FROM lines
), rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS text,
           count(*) FILTER (removed) AS n_removed_lines
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

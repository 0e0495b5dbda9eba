"""DuckDB SQL reference implementations of some of the corpus queries, over the same tables."""

NEAREST_SIGN_CODES_SQL = """
WITH distances AS (
    SELECT q.vec_id AS query_id, e.vec_id AS neighbor_id,
        len([pair FOR pair IN list_zip(q.embedding, e.embedding)
            IF coalesce(pair[1] > 0, false) != coalesce(pair[2] > 0, false)])::INT AS distance
    FROM embeddings q JOIN embeddings e ON q.vec_id != e.vec_id
    WHERE q.vec_id % 100 = 0 AND len(q.embedding) > 0 AND len(e.embedding) > 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS rank,
    neighbor_id, distance
FROM distances QUALIFY rank <= 10
"""

REMOVE_REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows),
covered AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

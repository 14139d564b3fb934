"""DuckDB reference query for ``substrings``."""

REPEATED_PASSAGE_REMOVAL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT line, doc_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT line, doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY place + 12 <= n_words
), repeated AS (
    SELECT line, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), covered AS (
    SELECT line, unnest(range(place, place + 13)) AS place FROM repeated
), kept AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN covered USING (line, place)
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (line)
"""

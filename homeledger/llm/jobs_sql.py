"""Unoptimized DuckDB SQL reference implementations of selected corpus jobs."""

EXACT_COPIES = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM (SELECT DISTINCT doc_id, text FROM documents WHERE doc_id IS NOT NULL)
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM bare
"""

BENCHMARK_CONTAMINATION = r"""
WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words, least(len(words), 5) AS width
    FROM benchmark WHERE item_id IS NOT NULL AND len(words) > 0
), item_shingles AS (
    SELECT DISTINCT item_id, words[start : start + width - 1] AS shingle
    FROM items, range(1, len(words) - width + 2) AS starts (start)
), texts AS (
    SELECT DISTINCT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
), document_shingles AS (
    SELECT DISTINCT doc_id, unnest([words[start : start + width - 1] FOR start IN range(1, len(words) + 1)]) AS shingle
    FROM texts, (SELECT DISTINCT width FROM items)
), contained AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM document_shingles
    JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM item_shingles) USING (shingle)
    GROUP BY doc_id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM texts LEFT JOIN contained USING (doc_id) GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), frequent AS (
    SELECT lang, words[start : start + size - 1] AS words, count(*) AS f
    FROM pieces, range(1, 5) AS sizes (size), range(1, len(words) - size + 2) AS starts (start)
    GROUP BY ALL HAVING f >= 30
), nested AS (
    SELECT lang, words[start : start + size - 1] AS words, f
    FROM frequent, range(2, len(words)) AS sizes (size), range(1, len(words) - size + 2) AS starts (start)
), cuts AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, f AS a, cut, words[:cut] AS head, words[cut + 1:] AS tail
    FROM frequent AS own, range(1, len(words)) AS cuts (cut)
    WHERE NOT EXISTS (FROM nested WHERE (lang, words) = (own.lang, own.words) AND 100 * f >= 80 * own.f)
), scored AS (
    SELECT cuts.lang, phrase, a, heads.f AS l, tails.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN frequent AS heads ON heads.lang = cuts.lang AND heads.words = head
    JOIN frequent AS tails ON tails.lang = cuts.lang AND tails.words = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

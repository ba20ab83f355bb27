"""DuckDB reference SQL for the corpus queries that are fully expressible in SQL. Tests compare results against it."""

BEST_MATCHING_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id % 50 = 0 AND other.vec_id != query.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

REPEATED_PASSAGE_REPORT = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split
), windows AS (
    SELECT *, if(place + 12 <= n, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM windows
), covered AS (
    SELECT *,
        bool_or(is_repeat) OVER (in_order ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS removed,
        bool_or(is_repeat) OVER (in_order ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM repeats WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    (count(*) FILTER (removed AND follows_removed IS NOT TRUE))::INT AS n_repeats
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

LICENSE_FAMILY_MENTIONS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), mentions AS (
    SELECT row_no, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER ahead = 'license' THEN word
        WHEN (word, lead(word) OVER ahead, lead(word, 2) OVER ahead) = ('general', 'public', 'license') THEN 'gpl'
    END AS family
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place)
    QUALIFY family IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM split LEFT JOIN mentions USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM pieces, range(1, 6) sizes(size)
), frequent AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 100
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), inside AS (
    SELECT lang, words[i:j] AS words, f
    FROM frequent, range(1, 6) firsts(i), range(1, 6) lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
), weakest AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * whole.f * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM frequent whole
    JOIN totals USING (lang)
    JOIN range(1, 5) cuts(k) ON k < len(whole.words)
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    ANTI JOIN inside ON inside.lang = whole.lang AND inside.words = whole.words AND inside.f >= whole.f
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE lang
FROM weakest
QUALIFY rank <= 2000
"""

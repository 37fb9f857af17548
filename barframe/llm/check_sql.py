"""DuckDB reference SQL that independently computes the corpus query results, over views named after the tables."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM worded WHERE NOT is_document AND len(words) > 0
), numbered AS (
    SELECT doc_id, generate_subscripts(words, 1) AS first_word, unnest(words) AS word FROM worded WHERE is_document
), followed AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM numbered
), document_windows AS MATERIALIZED (
    SELECT doc_id, size, first_word, list_aggregate(run[1:size], 'string_agg', ' ') AS phrase
    FROM followed JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(run)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS word
    FROM document_windows JOIN item_windows USING (size, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE is_document
"""

QUALITY_VERDICTS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, first_word, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS first_word, unnest(words) AS word FROM worded)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY first_word)
    QUALIFY phrase IS NOT NULL
), repeated AS (
    SELECT doc_id, first_word FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(first_word, first_word + 3)) AS word FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        length(regexp_replace(body, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len([1 FOR line IN lines IF regexp_matches(line, '^[\s\x0B]*[-*•‣◦][\s\x0B]')]) AS n_bullet_lines,
        len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\x0B]*$')]) AS n_ellipsis_lines
    FROM worded LEFT JOIN covered USING (doc_id)
), ruled AS (
    SELECT *, [
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(10 * n_symbols > n_words, 'many_symbols', NULL),
        if(10 * n_dup_lines > 3 * n_lines, 'repeated_lines', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'odd_word_length', NULL),
        if(5 * n_letters < 3 * word_chars, 'few_letters', NULL),
        if(2 * n_capitals > n_letters, 'mostly_capitals', NULL),
        if(10 * n_bullet_lines > 9 * n_lines, 'mostly_bullets', NULL),
        if(10 * n_ellipsis_lines > 3 * n_lines, 'many_ellipses', NULL)
    ] AS failed
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_count(failed[1:2]) > 0 AS base_failed,
    list_count(list_select(failed, [1, 2, 3, 6, 7])) = 0 AND list_count(failed) <= 1 AS kept,
    n_lines, n_letters, n_capitals, n_bullet_lines, n_ellipsis_lines,
    list_sum([if(failed[i + 1] IS NULL, 0, 1 << i) FOR i IN range(9)])::BIGINT AS failure_bits,
    2 AS policy_version,
    coalesce(list_aggregate(failed, 'string_agg', ','), '') AS failed_rules
FROM ruled
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM (SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded)
    QUALIFY place < n OR n = 1
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

NEAREST_EMBEDDINGS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)
        / (sqrt(list_dot_product(q.vector, q.vector)) * sqrt(list_dot_product(c.vector, c.vector))) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

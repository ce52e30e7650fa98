"""DuckDB reference implementations of the corpus queries expressible in plain SQL, used to verify results in tests."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, len(words) - 1)]) AS three
    FROM split
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) AS n_bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_ellipses
    FROM split LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT (base_failed OR 10 * n_symbols > n_words OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words
            OR 2 * n_dup_lines > n_lines OR 10 * n_letterless > 3 * n_words OR 2 * n_capitals > word_chars
            OR 10 * n_bullets > 9 * n_lines OR (n_lines > 3 AND 10 * n_ellipses > 3 * n_lines)) AS kept
FROM measured
"""

"""DuckDB reference queries for the expected output of the built-in pipelines, where expressible in SQL."""

QUALITY_RULES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
               AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda i: words[i : i + 2])) AS three
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step)
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(texts.words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated.words, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(string_split(body, chr(10))) AS n_lines
    FROM texts LEFT JOIN repeated USING (doc_id)
)
SELECT * EXCLUDE (n_capitals, n_lines),
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 4 * n_symbols <= n_words AND 5 * n_capitals <= 2 * word_chars
           AND 3 * n_dup_lines <= 2 * n_lines AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM measures
"""

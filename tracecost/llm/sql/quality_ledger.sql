WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
),
repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT
            doc_id, generate_subscripts(words, 1) AS place,
            unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
        FROM split
    )
    WHERE c IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated_windows)
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        coalesce(length(array_to_string(lines, '')), 0) AS line_chars,
        line_chars - coalesce(length(array_to_string(list_distinct(lines), '')), 0) AS dup_chars,
        len(list_filter(lines, lambda l: suffix(l, '...') OR suffix(l, '…'))) AS cut_lines,
        (
            (n_words < 50)::INT
            + 2 * (2 * n_repeat_words > n_words)::INT
            + 4 * (10 * n_symbols > n_words)::INT
            + 8 * (10 * dup_chars > 3 * line_chars)::INT
            + 16 * (10 * len(regexp_extract_all(whole, '\p{Lu}')) > 3 * word_chars)::INT
            + 32 * (word_chars < 2 * n_words OR word_chars > 15 * n_words)::INT
            + 64 * (5 * len(regexp_extract_all(whole, '[0-9]')) > 2 * word_chars)::INT
            + 128 * (cut_lines > 2 AND 10 * cut_lines > 3 * len(lines))::INT
            + 256 * (100 * len(regexp_extract_all(whole, '[\x00-\x08\x{FFFD}]')) > word_chars)::INT
        )::BIGINT AS failure_bits
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits % 4 > 0 AS base_failed, failure_bits = 0 AS kept, failure_bits
FROM measured

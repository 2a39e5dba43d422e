WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), onward AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM words
), repeated AS (
    SELECT doc_id, place
    FROM onward
    WHERE len(ahead) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, ahead) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS inside FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters
    FROM split LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *, (n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
        + 4 * (10 * n_symbols > n_words)::BIGINT
        + 8 * (2 * n_dup_lines > n_lines)::BIGINT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 12 * n_words)::BIGINT
        + 32 * (2 * n_capitals > word_chars)::BIGINT
        + 64 * (2 * n_non_letters > word_chars)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits & 3 <> 0 AS base_failed, failure_bits = 0 AS kept, failure_bits, 2 AS policy_version
FROM ledger

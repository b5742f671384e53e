-- Each text measured, and judged by the base and the standard rules.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1),
                                 lambda i: words[i] || ' ' || words[i + 1] || ' ' || words[i + 2])) AS gram
    FROM split
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(list_filter(words, lambda w: regexp_matches(w, '[A-Za-z]|[^\x00-\x7F]'))) AS n_letter_words,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           list_transform(lines, lambda l: trim(l, E' \t\r\f' || chr(11))) AS trimmed
    FROM split LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT *, [
        n_words < 50,
        100 * n_repeat_words > 50 * n_words,
        100 * n_symbols > 20 * n_words,
        100 * n_dup_lines > 50 * n_lines,
        word_chars NOT BETWEEN 2 * n_words AND 15 * n_words,
        100 * n_letter_words < 70 * n_words,
        100 * n_capitals > 40 * word_chars,
        100 * len(list_filter(trimmed, lambda l: regexp_matches(l, '^([-*] |[•‣◦])'))) > 90 * n_lines,
        100 * len(list_filter(trimmed, lambda l: regexp_matches(l, '(\.\.\.|…)$'))) > 30 * n_lines,
        100 * len(list_filter(trimmed, lambda l: regexp_matches(l, '[.!?"”»。]$'))) < 12 * n_lines,
        n_words > 100000
    ] AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures[1] OR failures[2] AS base_failed,
       NOT list_bool_or(failures[1:7]) AS kept,
       list_sum(list_transform(failures, lambda failed, i: failed::INT << (i - 1)))::BIGINT AS failure_bits,
       array_to_string(list_where(['few_words', 'repeated_words', 'symbols', 'repeated_lines',
                                   'word_length', 'few_letters', 'shouting'], failures[1:7]), ',') AS broken_rules,
       '2' AS policy
FROM judged

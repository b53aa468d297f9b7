"""The results of corpus queries as DuckDB SQL, where SQL can state them. The tests compare the two."""

# DuckDB's levenshtein counts bytes rather than characters, so the single edit is spelt out.
DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
), firsts AS (
    SELECT line, length(line) AS size, left(line, 10) AS head, right(line, 10) AS tail, min((doc_id, line_no)) AS place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY line
), near_copies AS (
    SELECT later.place
    FROM (SELECT *, unnest([size - 1, size, size + 1]) AS other_size FROM firsts) AS later
    JOIN firsts AS earlier ON earlier.size = other_size
    WHERE CASE WHEN earlier.place >= later.place THEN false
               WHEN later.size > 20 AND earlier.head != later.head AND earlier.tail != later.tail THEN false
               WHEN earlier.size = later.size THEN list_contains(
                   [left(earlier.line, gap) = left(later.line, gap)
                    AND substr(earlier.line, gap + 2) = substr(later.line, gap + 2) FOR gap IN range(later.size)], true)
               ELSE list_contains(
                   [left(earlier.line, gap) || substr(earlier.line, gap + 2) = later.line
                    OR left(later.line, gap) || substr(later.line, gap + 2) = earlier.line
                    FOR gap IN range(later.size + 1)], true) END
), kept AS (
    SELECT place FROM firsts EXCEPT SELECT place FROM near_copies
), judged AS (
    SELECT lines.*, place IS NOT NULL OR NOT regexp_matches(line, '[^\x20\x09-\x0D]') AS stays
    FROM lines LEFT JOIN kept ON place = (doc_id, line_no)
)
SELECT doc_id,
       CASE WHEN text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), '') END AS text,
       count(line)::INT AS n_lines,
       (count(line) FILTER (NOT stays))::INT AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), phrases AS (
    SELECT doc_id, start, word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW later AS (PARTITION BY doc_id ORDER BY start)
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, lang, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(lines) AS n_lines, n_lines - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)
), signals AS (
    SELECT doc_id, lang, source, base_failed, rules.*,
           2 * pow(1.02, ceil(ln(greatest(signal, 1e-6)) / ln(1.02))) / 2.02 AS rounded
    FROM counted, LATERAL (VALUES
        (1, 'word_length', word_chars / n_words, 0.4),
        (2, 'symbols', n_symbols / n_words, 0.03),
        (3, 'capitals', n_capitals / word_chars, 0.08),
        (4, 'duplicate_lines', n_dup_lines / n_lines, 0.12),
        (5, 'repeated_words', n_repeat_words / n_words, 0.12)
    ) AS rules(rule_no, rule, signal, least_spread)
    WHERE n_words > 0
), quartiles AS (
    SELECT rule, lang, source, count(*) AS n_docs, quantile_disc(rounded, [0.25, 0.75]) AS q
    FROM signals WHERE NOT base_failed GROUP BY rule, ROLLUP (lang, source)
), chosen AS (
    SELECT own.rule, own.lang, own.source,
           CASE WHEN own.n_docs >= 100 THEN own.q WHEN wider.n_docs >= 100 THEN wider.q ELSE overall.q END AS q
    FROM quartiles AS own
    JOIN quartiles AS wider ON wider.rule = own.rule AND wider.lang = own.lang AND wider.source IS NULL
    JOIN quartiles AS overall ON overall.rule = own.rule AND overall.lang IS NULL
), broken AS (
    SELECT doc_id, list(rule ORDER BY rule_no) AS rules
    FROM signals JOIN chosen USING (rule, lang, source)
    WHERE signal > q[2] + 3 * greatest(q[2] - q[1], least_spread)
       OR rule = 'word_length' AND signal < q[1] - 3 * greatest(q[2] - q[1], least_spread)
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND rules IS NULL AS kept, coalesce(array_to_string(rules, ','), '') AS broken_rules
FROM counted LEFT JOIN broken USING (doc_id)
"""

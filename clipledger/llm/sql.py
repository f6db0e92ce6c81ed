"""DuckDB reference SQL for the exact outputs of the queries, run against views named after the tables.

These statements compare values directly instead of hashing, so they are slow and intended for tests. Each returns
only the columns that do not depend on a fitted model or random sampling.
"""

_WORDS = r"""(SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents)"""


def _windows(source: str, width: int) -> str:
    return f"""(
        SELECT doc_id, start, start + {width} AS stop, phrase
        FROM (
            SELECT doc_id, unnest(starts) AS start,
                unnest([array_to_string(words[i:i + {width - 1}], ' ') FOR i IN starts]) AS phrase
            FROM (SELECT doc_id, words, range(1, len(words) - {width - 2}) AS starts FROM {source})
        )
    )"""


TEXT_STATISTICS_SQL = rf"""
    WITH repeated AS (SELECT * FROM {_windows(_WORDS, 5)} QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(start, stop)) AS place FROM repeated) GROUP BY doc_id
    ),
    lined AS (
        SELECT *, [x FOR x IN split(coalesce(text, ''), chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
        FROM {_WORDS}
    )
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
    WITH late AS (SELECT * FROM {_windows(_WORDS, 13)} QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
    removed AS (SELECT DISTINCT doc_id, unnest(range(start, stop)) AS place FROM late),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM {_WORDS}),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
        sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM {_WORDS} LEFT JOIN kept USING (doc_id)
"""

NEAR_COPY_GROUPS_SQL = rf"""
    WITH RECURSIVE lowered AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT doc_id, phrase FROM {_windows("lowered", 5)}
        UNION SELECT doc_id, array_to_string(words, ' ') FROM lowered WHERE len(words) BETWEEN 1 AND 4
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (phrase)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
    ),
    reach (doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
    )
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
        min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach GROUP BY doc_id
"""

EXACT_COPY_GROUPS_SQL = r"""
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(normal) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
    WINDOW same AS (PARTITION BY normal)
"""

SOURCE_TARGETS_SQL = f"""
    WITH RECURSIVE sized AS (SELECT doc_id, source, len(words) AS size FROM {_WORDS}),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
        FROM sized GROUP BY source
    ),
    levels (level) AS (
        SELECT 0::DOUBLE
        UNION
        SELECT (
            SELECT sum(if(level * weight > 3 * source_size, -2, 1) * source_size)
                / sum(if(level * weight > 3 * source_size, 0, weight))
            FROM sources
        ) FROM levels
    )
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

URL_VERDICTS_SQL = """
    WITH rules (given, rule_host, rule_path) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
            ('block', 'net', '/es/'), ('block', 'net', '/fr/')
    ),
    parsed AS (
        SELECT row_number() OVER () AS row_no, page_id,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(given, 'allow') AS verdict
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""

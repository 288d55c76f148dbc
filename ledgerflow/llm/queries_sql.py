"""Reference DuckDB SQL for the parts of the corpus queries that SQL can express. Not designed to scale."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TOKENIZED_SUBQUERY = f"(SELECT doc_id, source, coalesce(text, '') AS text, {_WORDS_EXPR} AS words FROM documents)"


def _build_repeated_words_sql(width: int, partition_by: str) -> str:
    """Build a subquery for the (doc_id, place) of each word in an n-gram repeated within its ``partition_by`` group."""
    return f"""(
        SELECT DISTINCT doc_id, unnest(range(start, start + {width})) AS place
        FROM (
            SELECT doc_id, start FROM (
                SELECT doc_id, unnest(range(1, len(words) - {width - 2})) AS start,
                    unnest([array_to_string(words[i:i + {width - 1}], ' ') FOR i IN range(1, len(words) - {width - 2})])
                    AS passage
                FROM {_TOKENIZED_SUBQUERY})
            QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1))"""


QUALITY_STATISTICS = rf"""
    WITH repeats AS (SELECT doc_id, count(*) AS n FROM {_build_repeated_words_sql(8, "doc_id, passage")} GROUP BY doc_id),
    lined AS (
        SELECT *, [x FOR x IN string_split(text, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
        FROM {_TOKENIZED_SUBQUERY})
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM lined LEFT JOIN repeats USING (doc_id)"""

TEXTS_WITHOUT_REPEATED_PASSAGES = f"""
    WITH placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {_TOKENIZED_SUBQUERY}),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
        FROM placed ANTI JOIN {_build_repeated_words_sql(35, "passage")} USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
        sha256(coalesce(rest, '')) AS kept_sha256
    FROM {_TOKENIZED_SUBQUERY} LEFT JOIN kept USING (doc_id)"""

# Water-filling: whichever sources are assumed capped, the rest get at most their true allocation, so the true level
# is the maximum over all candidates.
SOURCE_TARGETS = f"""
    WITH sizes AS (SELECT doc_id, source, len(words) AS size FROM {_TOKENIZED_SUBQUERY}),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight
        FROM sizes GROUP BY source),
    levels AS (
        SELECT (sum(source_size) OVER () - coalesce(sum(3 * source_size) OVER fuller, 0))
            / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS level
        FROM sources
        WINDOW fuller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source"""

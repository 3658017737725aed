"""DuckDB equivalents of the parts of the corpus queries that can be expressed in plain SQL."""

# List upper and lower case explicitly, since (?i) would also match the long s and the Kelvin sign.
_ASSIGNMENT_PATTERN = (
    "([Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
    """|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)"""
)

SECRET_COUNTS_SQL = f"""
WITH matched AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '{_ASSIGNMENT_PATTERN}', 2) AS assigned,
           regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') AS access,
           regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') AS hex
    FROM documents
)
SELECT doc_id,
       len([found FOR found IN assigned IF length(found) >= 6]) AS n_assign,
       len([found FOR found IN access IF length(found) >= 20]) AS n_access,
       len([found FOR found IN hex IF length(found) >= 24]) AS n_hex
FROM matched
"""

SECRET_DIGESTS_SQL = f"""
WITH patterns(rank, kind, pattern, value_group, least_length) AS (
    VALUES (1, 'assign', '{_ASSIGNMENT_PATTERN}', 2, 6),
           (2, 'access', 'AKIA[A-Z0-9]+', 0, 20),
           (3, 'hex', '[0-9a-f]+', 0, 24)
),
pieces AS (
    SELECT doc_id, rank, kind, least_length,
           unnest(regexp_split_to_array(text, pattern)) AS gap,
           unnest(regexp_extract_all(text, pattern)) AS found,
           unnest(regexp_extract_all(text, pattern, value_group)) AS value,
           generate_subscripts(regexp_split_to_array(text, pattern), 1) AS number
    FROM documents, patterns
),
spans AS (
    SELECT doc_id, rank, kind, length(found) AS size,
           sum(length(gap || found)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
    FROM pieces
    QUALIFY length(value) >= least_length
),
listed AS (
    SELECT doc_id,
           string_agg(concat_ws(':', kind, stop - size, stop) ORDER BY stop - size, rank) AS base
    FROM spans GROUP BY doc_id
)
SELECT doc_id, sha256(coalesce(base, '')) AS base_sha256
FROM documents LEFT JOIN listed USING (doc_id)
"""

MIX_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER used_up, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER used_up, 0)) AS level
    FROM sources
    WINDOW used_up AS (
        ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM levels), 2 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

VERBATIM_LEAKS_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_replace(lower(' ' || text || ' '), '[^\pL\pN]+', ' ', 'g') AS words
    FROM documents
),
items AS (
    SELECT item_id, regexp_replace(lower(' ' || text || ' '), '[^\pL\pN]+', ' ', 'g') AS words
    FROM benchmark
)
SELECT doc_id, item_id FROM docs JOIN items ON contains(docs.words, items.words)
"""

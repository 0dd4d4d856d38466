"""DuckDB SQL fragments shared by the reference SQL of the queries.

The reference SQL states what a query returns in plain SQL over the input
tables, independently of the Spark plan, so tests can compare the two. Corpus
bytes are handled in DuckDB's escaped text form of a blob (``content::VARCHAR``),
where every byte outside printable ASCII, and the backslash, is written ``\\xHH``;
line ends and ASCII markers can then be found without decoding the file.
"""

from __future__ import annotations

DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def uuid5_sql(name_expr: str) -> str:
    """UUID v5 (DNS namespace) of a VARCHAR expression, as DuckDB SQL."""
    h = f"sha1(unhex('{DNS_NAMESPACE_HEX}') || encode({name_expr}))"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
        f"substr('89ab', ((strpos('0123456789abcdef', substr({h}, 17, 1)) - 1) % 4) + 1, 1) || "
        f"substr({h}, 18, 3) || '-' || substr({h}, 21, 12))"
    )


# Corpus files with normalized path, escaped text (line ends as LF), LF count,
# header-marker flag and category, following the classification rules.
CORPUS_CTE = r"""
files AS (
    SELECT replace(relative_path, '\', '/') AS relative_path, content,
           replace(replace(content::VARCHAR, '\x0D\x0A', '\x0A'), '\x0D', '\x0A') AS esc
    FROM source_files
),
shaped AS (
    SELECT *, string_split(relative_path, '/') AS parts FROM files
),
flagged AS (
    SELECT relative_path, content, esc,
           len(list_filter(parts, lambda p: p IN ('build', 'dist') OR ends_with(p, '.egg-info'))) > 0 AS by_path,
           CASE WHEN content IS NULL THEN false ELSE (
               contains(lower(array_to_string(list_slice(string_split(esc, '\x0A'), 1, 10), '\x0A')), 'auto-generated')
               OR contains(lower(array_to_string(list_slice(string_split(esc, '\x0A'), 1, 10), '\x0A')), 'autogenerated')
               OR contains(lower(array_to_string(list_slice(string_split(esc, '\x0A'), 1, 10), '\x0A')), 'do not edit')
               OR contains(lower(array_to_string(list_slice(string_split(esc, '\x0A'), 1, 10), '\x0A')), 'do not modify')
           ) END AS by_header,
           lower(parts[-1]) AS name,
           len(list_filter(list_slice(parts, 1, len(parts) - 1), lambda d: lower(d) IN ('test', 'tests'))) > 0 AS in_test_dir
    FROM shaped
),
manifest AS (
    SELECT relative_path,
           coalesce(octet_length(content), -1)::BIGINT AS size_bytes,
           CASE WHEN by_path OR by_header THEN 'auto-generated'
                WHEN name IN ('setup.py', 'conftest.py', '__init__.py') THEN 'setup'
                WHEN in_test_dir OR starts_with(name, 'test_') THEN 'test'
                ELSE 'source' END AS category,
           CASE WHEN content IS NULL THEN -1
                ELSE ((length(esc) - length(replace(esc, '\x0A', ''))) // 4
                      + CASE WHEN octet_length(content) > 0 AND NOT ends_with(esc, '\x0A') THEN 1 ELSE 0 END)
           END::INTEGER AS num_lines
    FROM flagged
)
"""

# Topic-log rows with key and value decoded (null when not valid UTF-8) and
# whether the value is JSON text of an object.
LOG_CTE = r"""
log AS (
    SELECT topic, "partition", "offset", "timestamp", key, value,
           try(decode(key)) AS key_text, try(decode(value)) AS value_text
    FROM topic_log
),
checked AS (
    SELECT *, CASE WHEN coalesce(json_valid(value_text), false) THEN json_type(value_text) = 'OBJECT' ELSE false END AS is_object
    FROM log
),
objects AS (
    SELECT *, CASE WHEN is_object THEN value_text END AS js FROM checked
)
"""


def field(name: str) -> str:
    """A string field of the event JSON (JSON text for non-string values)."""
    return f"json_extract_string(js, '$.{name}')"


def int_field(name: str, bits: int = 32) -> str:
    """An integer field: JSON integers that fit, else null."""
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    sql_type = "INTEGER" if bits == 32 else "BIGINT"
    return (
        f"CASE WHEN json_type(js, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"AND try_cast(json_extract_string(js, '$.{name}') AS HUGEINT) BETWEEN {lo} AND {hi} "
        f"THEN json_extract_string(js, '$.{name}')::{sql_type} END"
    )


def time_field(name: str) -> str:
    return f"try_cast(json_extract_string(js, '$.{name}') AS TIMESTAMPTZ)"


def good(topic: str, required: tuple[str, ...] = ()) -> str:
    """Filter for rows a store accepts from a topic."""
    extra = "".join(f" AND {field(r)} IS NOT NULL" for r in required)
    return f"topic = '{topic}' AND key IS NOT NULL AND is_object AND {field('id')} IS NOT NULL{extra}"

"""Stable name-based ids (UUID version 5) as native Spark column expressions.

An id is the UUID v5 of a name in the standard DNS namespace: SHA-1 over the
namespace's 16 bytes followed by the UTF-8 bytes of the name, version nibble set
to 5 and variant bits to RFC 4122. Computing it with ``sha1`` keeps id
generation inside whole-stage codegen; no Python runs per row.

Names used by the graph:
    node   "{file_path}:{ast_path}"
    edge   "{file_path}:{source_id}->{target_id}:{type}"
    file   "{file_path}"
    error  "{file_path}:error"
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The RFC 4122 DNS namespace, 6ba7b810-9dad-11d1-80b4-00c04fd430c8, as hex.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def uuid5(name: Column) -> Column:
    """UUID v5 text (36 lower-case characters) of a string column.

    The digest is the one element of an array, so that it is worked out once for all its parts.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    return F.transform(F.array(digest), _uuid_text)[0]


def _uuid_text(digest: Column) -> Column:
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(
        digest.substr(1, 8), F.lit("-"),
        digest.substr(9, 4), F.lit("-5"),
        digest.substr(14, 3), F.lit("-"),
        variant, digest.substr(18, 3), F.lit("-"),
        digest.substr(21, 12),
    )


def node_id(file_path: Column, ast_path: Column) -> Column:
    return uuid5(F.concat(file_path, F.lit(":"), ast_path))


def edge_id(file_path: Column, source_id: Column, target_id: Column, edge_type: Column | str) -> Column:
    return uuid5(F.concat(file_path, F.lit(":"), source_id, F.lit("->"), target_id, F.lit(":"), F.lit(edge_type)))


def file_id(file_path: Column) -> Column:
    return uuid5(file_path)


def error_id(file_path: Column) -> Column:
    return uuid5(F.concat(file_path, F.lit(":error")))

"""Payload serialisation and fingerprints of raw source rows, as Spark SQL text.

A payload is a row's raw values in its own file's columns.  Two payloads are
equal only when the column sets and all values are equal, so the fingerprint
hashes the file's sorted column list together with the JSON of the raw values
(columns a file does not carry are null in the landed table).  Both are built
with ``to_json`` and ``sha2`` on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from sluice.functions.parsing import lit, name

# to_json options: keep nulls, and keep microseconds in timestamps.
JSON_OPTIONS = (
    "map('ignoreNullFields', 'false', "
    "'timestampFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSSXXX', "
    "'timestampNTZFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSS', "
    "'dateFormat', 'yyyy-MM-dd')"
)


def payload_hash(raw_columns: Sequence[str], file_columns: str) -> str:
    """SHA-256 over ``file_columns``, the text of the file's sorted column set, and the row's raw values."""
    values = "to_json(named_struct(" + ", ".join(f"{lit(c)}, {name(c)}" for c in sorted(raw_columns)) + f"), {JSON_OPTIONS})"
    return f"sha2(concat_ws('\\u0001', {file_columns}, {values}), 256)"


def payload_json(raw_columns: Sequence[str], file_columns: str, keys: Sequence[str] | None = None) -> str:
    """The raw row as a JSON object whose keys are exactly the file's columns.

    ``raw_columns`` are the columns holding the raw values and ``keys`` their
    source names (the same by default).  Non-finite floats are written as
    strings and nulls as JSON null.  A column listed for the file but absent
    from the landed table is written as null.
    """
    keys = list(keys) if keys is not None else list(raw_columns)
    pairs = sorted(zip(keys, raw_columns))
    members = [
        f"case when array_contains({file_columns}, {lit(k)}) then "
        f"regexp_replace(to_json(named_struct({lit(k)}, {name(c)}), {JSON_OPTIONS}), '^\\\\{{|\\\\}}$', '') end"
        for k, c in pairs
    ]
    known = "array(" + ", ".join(lit(k) for k, _ in pairs) + ")"
    unknown = f"array_join(transform(array_except({file_columns}, {known}), x -> concat('\"', x, '\":null')), ',')"
    return f"concat('{{', concat_ws(',', {', '.join(members)}, nullif({unknown}, '')), '}}')"

"""Expressions for matching and splitting free text, and extracting strings from JSON."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from cadencia.functions.columns import ColumnOrName, as_column, bind_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text contains a regex match, using Unicode case-insensitive matching."""
    return as_column(text).rlike(f"(?iu){pattern}")


def split_distinct(text: ColumnOrName, separator: str = ",") -> Column:
    """Split a delimited string into distinct, trimmed, non-empty entries."""
    entries = transform(split(text, re.escape(separator)), lambda entry: trim(entry))
    return array_remove(array_distinct(entries), "")


def extract_json_string(
    text: ColumnOrName, path: str, parsed: ColumnOrName | None = None
) -> Column:
    """Return the string at a dotted path, or null unless the text is exactly one valid JSON object.

    For duplicate keys, the last value is used. To extract several paths with a single parse, call
    `parse_json_paths` with all of them and pass the resulting column as `parsed`.
    """

    def extract_value(parsed: Column) -> Column:
        before, document, after = (get(parsed["parts"], index) for index in range(3))
        is_single_value = (before["marker"] == _sentinel_hash(text)) & (
            after["marker"] == before["marker"]
        )
        value = reduce(getitem, path.split("."), document)
        is_string = schema_of_variant(value) == "STRING"
        return when(
            parsed["fault"].isNull() & is_single_value & is_string, value.cast("string")
        )

    single_path_value = bind_once(parse_json_paths(text, [path]), extract_value)
    if parsed is None:
        return single_path_value
    # Reparse on error: it may affect only another path, such as a number in place of an object.
    shared = as_column(parsed)
    return when(shared["fault"].isNull(), extract_value(shared)).otherwise(
        single_path_value
    )


def parse_json_paths(text: ColumnOrName, paths: Sequence[str]) -> Column:
    """Parse `paths` in one pass for `extract_json_string`. No path may be nested under another.

    Spark's parser stops after the first value and ignores trailing content, so the text is wrapped
    in two sentinels and must be the only value between them.
    """
    # Quote the hash, as the parser creates a JSON writer for each number it reads as a string.
    sentinel = concat(lit('{"marker":"'), _sentinel_hash(text), lit('"}'))
    parts = [lit('{"parts":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")]
    schema = (
        f"parts array<struct<{_build_json_schema(paths)}, marker string>>, fault string"
    )
    return from_json(concat(*parts), schema, STRICT_JSON_OPTIONS)


def _sentinel_hash(text: ColumnOrName) -> Column:
    """Hash the text to get a sentinel value that the text itself cannot spoof."""
    return xxhash64(text).cast("string")


def _build_json_schema(paths: Sequence[str]) -> str:
    subpaths_by_key = defaultdict(list)
    for key, _, subpath in (path.partition(".") for path in paths):
        subpaths_by_key[key].append(subpath)
    return ", ".join(
        (
            f"`{key}` struct<{_build_json_schema(subpaths)}>"
            if all(subpaths)
            else f"`{key}` variant"
        )
        for key, subpaths in subpaths_by_key.items()
    )

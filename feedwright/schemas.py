"""Utilities for declaring schemas, comparing them and generating column names."""

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import StructType

Schema = StructType | str

_SIMPLE_IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)


def as_struct(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing DDL strings such as ``id BIGINT NOT NULL``."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not isinstance(struct, StructType):
        raise TypeError(f"Expected a list of named fields, got {struct!r}")
    return struct


@dataclass(frozen=True)
class SchemaChanges:
    """Differences between the top-level fields of a schema and those of a baseline."""

    missing: list[str]
    new: list[str]
    retyped: dict[str, tuple[str, str]]

    @property
    def compatible(self) -> bool:
        """Whether every baseline field is still present with the same type. New fields are allowed."""
        return not self.missing and not self.retyped


def compare_schemas(baseline: Schema, observed: Schema) -> SchemaChanges:
    """Compare fields by exact name and type, ignoring their order and nullability."""
    baseline_types, observed_types = (
        {field.name: field.dataType.simpleString() for field in as_struct(schema)}
        for schema in (baseline, observed)
    )
    return SchemaChanges(
        missing=[name for name in baseline_types if name not in observed_types],
        new=[name for name in observed_types if name not in baseline_types],
        retyped={
            name: (type_name, observed_types[name])
            for name, type_name in baseline_types.items()
            if observed_types.get(name, type_name) != type_name
        },
    )


def column_names(json_keys: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """Map each JSON key to a valid column name.

    Unlike column names, JSON keys are case-sensitive and may contain any character. A key is used as is
    unless it is invalid or collides with a name in use, in which case it is sanitized and given a hash suffix.
    """
    used_names = {name.lower() for name in taken}
    names_by_key = {}
    for key in json_keys:
        name = key
        if not _SIMPLE_IDENTIFIER_PATTERN.fullmatch(name) or name.lower() in used_names:
            digest = hashlib.sha256(key.encode()).hexdigest()[:12]
            name = "_".join([*_SIMPLE_IDENTIFIER_PATTERN.findall(key), digest])
        used_names.add(name.lower())
        names_by_key[key] = name
    return names_by_key

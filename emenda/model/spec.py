"""Object type definitions: keys, properties, write permissions and backing tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from emenda.functions.text import to_camel_case

IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

KINDS = ("key", "source", "editable", "link", "computed", "retired")
VERBS = ("create", "edit", "revert", "delete")
LINK_OPS = ("link", "edit_link", "revert_link", "unlink")

LINEAGE_COLUMNS = {"_etl_run_id": "string", "_etl_ts": "timestamp"}
CONTROL_COLUMNS = {"is_new": "boolean", "is_deleted": "boolean", "editor": "string"}

# Columns that edit stores, deliveries, requests and reports add alongside a type's own columns.
RESERVED_NAMES = frozenset("""
    is_new is_deleted editor updated_at src_updated_at synced_at pulled_at null_overrides
    line_id run_id run_mode batch_ts
    seq ts op body batch_id error property outcome
    source edit in_source has_edit object_origin visible instant version_no valid_from valid_to change_type refresh_no
    base_rows decision recovery
    """.split())

_SCALAR_TYPES = (
    StringType,
    IntegerType,
    LongType,
    DoubleType,
    DecimalType,
    BooleanType,
    DateType,
    TimestampType,
)


class DeclarationError(ValueError):
    """Raised when a type declaration, or a name or change that refers to one, is invalid."""


def check_identifier(name: str) -> str:
    """Validate that ``name`` is safe to interpolate into SQL unquoted, and return it."""
    if not IDENTIFIER.fullmatch(name):
        raise DeclarationError(
            f"{name!r} is not a plain identifier ({IDENTIFIER.pattern})"
        )
    return name


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def get_digit_limits(data_type: str) -> tuple[int, int] | None:
    """Return the maximum integer and fractional digits of an integer or decimal type, or ``None`` for other types."""
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        return int(decimal_match[1]) - int(decimal_match[2]), int(decimal_match[2])
    return {"int": (10, 0), "bigint": (19, 0)}.get(data_type)


@dataclass(frozen=True)
class Property:
    """One column of an object type.

    ``kind`` determines who writes it: a ``key`` identifies the object, a ``source`` value is owned by upstream
    (users supply it only on create), users may override an ``editable`` value or a ``link`` to another object,
    a ``computed`` value is the SQL ``expression`` evaluated over the reconciled values, and a ``retired`` property
    has been removed from the type but still has a column in the edit stores.

    ``target`` is the type referenced by a link or by a key column of a many-to-many link; ``link_name``
    is the link's name in requests. The other fields constrain requests: ``required`` and ``default`` apply
    on create, strings are trimmed before their ``length`` is checked, ``bounds`` are inclusive decimal
    literals, and ``choices`` lists the allowed strings. If ``from_form`` is set, a number may be
    sent as a string and is treated as 0 when null or blank.
    """

    name: str
    type: str
    kind: str
    expression: str | None = None
    target: str | None = None
    link_name: str | None = None
    required: bool = False
    default: str | None = None
    length: tuple[int, int] | None = None
    bounds: tuple[str, str] | None = None
    choices: tuple[str, ...] = ()
    from_form: bool = False

    def __post_init__(self) -> None:
        check_identifier(self.name)
        if self.name.startswith("_") or self.name.lower() in RESERVED_NAMES:
            raise DeclarationError(f"the property name {self.name!r} is reserved")
        if self.kind not in KINDS:
            raise DeclarationError(
                f"{self.name}: kind must be one of {KINDS}, not {self.kind!r}"
            )
        if (self.kind == "computed") != bool(self.expression):
            raise DeclarationError(
                f"{self.name}: computed properties, and only they, need an expression"
            )
        if self.kind == "link" and not (self.target and self.link_name):
            raise DeclarationError(
                f"{self.name}: a link needs a target and a link_name"
            )

    @property
    def family(self) -> str:
        """The type without its parameters: ``decimal`` for ``decimal(12,2)``, ``array`` for ``array<string>``."""
        return re.split("[(<]", self.type)[0]

    @property
    def field(self) -> str:
        """The property's name in request bodies: ``hire_date`` is sent as ``hireDate``."""
        return to_camel_case(self.name)


@dataclass(frozen=True)
class Action:
    """A request type: its ``op`` in the log, the ``verb`` that selects its transitions, and its writable properties.

    ``body`` describes the payload: ``values`` for the properties, the name of one ``property`` to null, or ``nothing``.
    """

    op: str
    verb: str
    properties: tuple[Property, ...]
    body: str

    @property
    def supplied(self) -> tuple[Property, ...]:
        return self.properties if self.body == "values" else ()


@dataclass(frozen=True)
class ObjectType:
    """A keyed entity. A many-to-many link is an object type whose key columns are all foreign keys.

    ``key_prefix`` prevents user-created keys from colliding with upstream keys. A ``mirrored`` type's source is a
    keyed copy without lineage columns; any other source may contain duplicate keys. A ``clearable`` type's edit rows
    list the properties that were explicitly set to null.
    """

    name: str
    properties: tuple[Property, ...]
    key_prefix: str = ""
    mirrored: bool = False
    clearable: bool = False

    def __post_init__(self) -> None:
        check_identifier(self.name)
        if not self.keys:
            raise DeclarationError(f"{self.name} has no key")
        if len({prop.name.lower() for prop in self.properties}) < len(self.properties):
            raise DeclarationError(f"{self.name} declares a property twice")

    @classmethod
    def from_dict(cls, declaration: Mapping[str, Any]) -> ObjectType:
        """Build a type from parsed JSON whose fields match those of this class and of :class:`Property`."""
        properties = tuple(
            Property(
                **{
                    name: tuple(v) if isinstance(v, list) else v
                    for name, v in fields.items()
                }
            )
            for fields in declaration["properties"]
        )
        return cls(**{**declaration, "properties": properties})

    def check(self, spark: SparkSession) -> None:
        """Validate the declared data types and check that computed expressions resolve. No data is read."""
        try:
            schema = DataType.fromDDL(
                to_ddl({prop.name: prop.type for prop in self.properties})
            )
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in self.object_columns.items()
            ]
            spark.range(0).selectExpr(*null_exprs).selectExpr("*", *self.computed_sql)
        except AnalysisException as error:
            raise DeclarationError(f"{self.name}: {error.getMessage()}") from error
        for column in schema:
            canonical_type = column.dataType.simpleString()
            if not _is_supported(column.dataType):
                raise DeclarationError(f"{column.name}: unknown type {canonical_type}")
            if self[column.name].type != canonical_type:
                raise DeclarationError(
                    f"{column.name}: write the type as {canonical_type}"
                )

    def __getitem__(self, name: str) -> Property:
        for prop in self.properties:
            if prop.name == name:
                return prop
        raise DeclarationError(f"{self.name} has no property {name!r}")

    def of_kind(self, *kinds: str) -> tuple[Property, ...]:
        return tuple(prop for prop in self.properties if prop.kind in kinds)

    @property
    def keys(self) -> list[str]:
        return [prop.name for prop in self.of_kind("key")]

    @property
    def values(self) -> list[str]:
        """The names of the non-key properties stored in both the source and the edit stores."""
        return [prop.name for prop in self.of_kind("source", "editable", "link")]

    @property
    def computed_sql(self) -> list[str]:
        return [
            f"CAST(({p.expression}) AS {p.type}) AS {p.name}"
            for p in self.of_kind("computed")
        ]

    @property
    def is_link(self) -> bool:
        return all(prop.target for prop in self.of_kind("key"))

    @property
    def object_columns(self) -> dict[str, str]:
        return {name: self[name].type for name in self.keys + self.values}

    @property
    def source_columns(self) -> dict[str, str]:
        return self.object_columns | ({} if self.mirrored else LINEAGE_COLUMNS)

    @property
    def edit_columns(self) -> dict[str, str]:
        """The columns shared by the hot and durable edit stores."""
        retired_columns = {prop.name: prop.type for prop in self.of_kind("retired")}
        null_override_columns = (
            {"null_overrides": "array<string>"} if self.clearable else {}
        )
        return (
            self.object_columns
            | retired_columns
            | null_override_columns
            | CONTROL_COLUMNS
        )

    @property
    def hot_columns(self) -> dict[str, str]:
        return self.edit_columns | {"updated_at": "timestamp"}

    @property
    def durable_columns(self) -> dict[str, str]:
        return self.edit_columns | {
            "src_updated_at": "timestamp",
            "synced_at": "timestamp",
        }

    def table(self, suffix: str) -> str:
        return f"{self.name}_{suffix}"

    @property
    def source_table(self) -> str:
        return self.table("sync" if self.mirrored else "base")

    @property
    def hot_table(self) -> str:
        return self.table("write")

    @property
    def durable_table(self) -> str:
        return self.table("app_changes")

    def actions(self, *verbs: str) -> tuple[Action, ...]:
        """Return the type's create, edit, revert and delete actions, optionally filtered by ``verbs``.

        A clearable type also has ``clear``, an edit that sets one property or link to an explicit null. Any property
        that can be cleared can also be reverted.
        """
        create, edit, revert, delete = LINK_OPS if self.is_link else VERBS
        nullable_props = (
            self.of_kind("editable", "link")
            if self.clearable
            else self.of_kind("editable")
        )
        supported_actions = [
            Action(create, "create", self.of_kind("source", "editable"), "values"),
            Action(edit, "edit", self.of_kind("editable"), "values"),
            Action(revert, "revert", nullable_props, "property"),
            Action(delete, "delete", (), "nothing"),
        ]
        if self.clearable:
            supported_actions.append(
                Action("clear", "edit", nullable_props, "property")
            )
        return tuple(
            action for action in supported_actions if action.verb in verbs or not verbs
        )

    def link_actions(self) -> tuple[Action, ...]:
        """Return the ``set_<link>`` and ``revert_<link>`` actions for each many-to-one link of the type."""
        return tuple(
            action
            for link in self.of_kind("link")
            for action in (
                Action(f"set_{link.link_name}", "edit", (link,), "values"),
                Action(f"revert_{link.link_name}", "revert", (link,), "nothing"),
            )
        )


def _is_supported(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_supported(data_type.elementType)
    if isinstance(data_type, MapType):
        return _is_supported(data_type.keyType) and _is_supported(data_type.valueType)
    if isinstance(data_type, StructType):
        return all(_is_supported(field.dataType) for field in data_type)
    return isinstance(data_type, _SCALAR_TYPES)

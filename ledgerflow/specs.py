"""Source table specifications: schemas and curation requirements."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.types import DataType, StructType


class Conversion(NamedTuple):
    """Parse a string column into a date or timestamp using a Spark datetime pattern.

    If several patterns are given, the first match is used. ``target`` is a type instance, class or name:
    ``DateType()``, ``DateType`` or ``"date"``.
    """

    column: str
    pattern: str | Sequence[str]
    target: DataType | type[DataType] | str


class Rule(NamedTuple):
    """A validation rule, given as a Column or SQL expression and evaluated after date parsing.

    Rows where the condition is false or null are rejected with ``reason``.
    """

    reason: str
    condition: Column | str


class Reference(NamedTuple):
    """A foreign key from ``column`` to the primary key of the ``parent`` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """Specification of a source table. The first field of ``schema`` is its primary key.

    Curation drops rows missing a ``required`` value, applies ``conversions`` and then ``rules``, and
    deduplicates by primary key if ``unique`` is set.
    """

    name: str
    schema: StructType
    required: Sequence[str] = ()
    conversions: Sequence[Conversion] = ()
    rules: Sequence[Rule] = ()
    unique: bool = False

    def __post_init__(self) -> None:
        unknown_columns = {*self.required, *self.date_columns} - set(self.schema.names)
        if unknown_columns:
            raise ValueError(
                f"{self.name} has no column named {', '.join(sorted(unknown_columns))}"
            )

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def date_columns(self) -> list[str]:
        return [name for name, _, _ in self.conversions]

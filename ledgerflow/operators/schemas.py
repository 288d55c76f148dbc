"""Validation of a batch's schema against its target table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerflow.functions.columns import column


@dataclass(frozen=True)
class SchemaDifference:
    """Names of the columns that do not match the expected schema. Falsy when the schemas match."""

    missing: tuple[str, ...] = ()
    extra: tuple[str, ...] = ()
    mistyped: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.missing or self.extra or self.mistyped)

    def __str__(self) -> str:
        return "; ".join(
            f"{kind} columns: {', '.join(names)}"
            for kind, names in vars(self).items()
            if names
        )


class SchemaMismatch(ValueError):
    """Raised when a batch's schema does not match its target table."""

    def __init__(self, difference: SchemaDifference, batch: str = "The batch"):
        super().__init__(f"{batch} does not fit the table; {difference}")
        self.difference = difference


def compare_schemas(actual: StructType, expected: StructType) -> SchemaDifference:
    """Compare exact column names and types, ignoring order and nullability. Duplicate names count as extra."""
    actual_types, expected_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (actual, expected)
    )
    names = actual.names
    return SchemaDifference(
        missing=tuple(name for name in expected_types if name not in actual_types),
        extra=tuple(
            name
            for index, name in enumerate(names)
            if name not in expected_types or name in names[:index]
        ),
        mistyped=tuple(
            name
            for name in expected_types
            if name in actual_types and actual_types[name] != expected_types[name]
        ),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``, or raise ``SchemaMismatch``. No columns are added, dropped or cast."""
    if difference := compare_schemas(df.schema, schema):
        raise SchemaMismatch(difference)
    return df if df.columns == schema.names else df.select(*map(column, schema.names))

"""Table and star schema definitions.

Types are always declared, never inferred from a sample: inferring a monetary column as an integer drops its decimals
during ingestion, and no later cast can recover them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the maximum string length in Unicode code points."""

    name: str
    type: DataType
    max_length: int | None = None


def text(name: str, max_length: int | None = None) -> Field:
    """Define a string column."""
    return Field(name, StringType(), max_length)


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. Parquet enforces no constraints, so ``operators.constraints`` checks them."""

    name: str
    fields: tuple[Field, ...]
    not_null: bool = False
    primary_key: str | None = None
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """All column names except the primary key."""
        return [name for name in self.columns if name != self.primary_key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields for reuse in another table definition."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def without_lengths(self) -> Table:
        """Return a copy of this definition without string length limits."""
        return replace(
            self, fields=tuple(replace(field, max_length=None) for field in self.fields)
        )

    def require_columns(self, df: DataFrame) -> None:
        """Raise a ``ValueError`` listing any declared columns missing from ``df``."""
        if missing := sorted(set(self.columns) - set(df.columns)):
            raise ValueError(f"{self.name} needs the columns {', '.join(missing)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in schema order. Drop extra columns and raise on missing ones."""
        self.require_columns(df)
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.type.simpleString()}) AS `{f.name}`"
                for f in self.fields
            )
        )


@dataclass(frozen=True)
class StarModel:
    """A mapping from a flat ``source`` table to a fact table of the same grain and its dimensions.

    The fact table references each dimension by a foreign key with the same name as the dimension's primary key.

    Attributes:
        natural: dimensions that use a source column as their natural key.
        surrogate: dimensions with one surrogate key per combination of ``unique`` columns, assigned in sort order.
        date_keys: maps each source date column to the fact table's foreign key to the calendar.
        partition_date: the date column whose year partitions the stored fact table.
    """

    source: Table
    fact: Table
    natural: tuple[Table, ...]
    surrogate: tuple[Table, ...]
    calendar: Table
    date_keys: Mapping[str, str]
    partition_date: str

    @property
    def dimensions(self) -> tuple[Table, ...]:
        """The dimensions other than the calendar."""
        return (*self.natural, *self.surrogate)

    @property
    def tables(self) -> tuple[Table, ...]:
        return (*self.dimensions, self.calendar, self.fact)

    @property
    def links(self) -> dict[str, Table]:
        """The fact table's foreign keys, mapped to the tables they reference."""
        return {key: self.calendar for key in self.date_keys.values()} | {
            d.primary_key: d for d in self.dimensions
        }

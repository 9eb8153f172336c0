"""Read line items by column name from a flat table or a star schema.

A report written against ``LineSource`` runs on both. On a star schema it joins only the dimensions it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_, or_
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, grouping_id, lit

from tallystar.functions.dates import date_key_to_date, is_day_key
from tallystar.operators.joins import Lookup, find_hot_keys, apply_lookups
from tallystar.runtime import can_broadcast, stage
from tallystar.schema import StarModel, Table

# Partition column of a stored fact table.
PARTITION_YEAR = "partition_year"

# Over-fetch factor for the fact rows used to find the cutoff value of a top-N query.
_TRIAL_FACTOR = 10


class LineSource(Protocol):
    """A flat-table view of line items, independent of how they are stored."""

    def prepared(self) -> Self:
        """Return an equivalent source with the work shared by multiple reports precomputed."""

    def where(self, condition: Column) -> Self:
        """Filter lines by a condition on their measures, such as sales or discount."""

    def in_years(self, date_col: str, years: Collection[int]) -> Self:
        """Filter to lines whose ``date_col`` falls in ``years``, using range predicates that can be pushed down."""

    def lines(self, *columns: str) -> DataFrame:
        """Return the given columns, with one row per line."""

    def subtotals(self, group_cols: Sequence[str], **measures: Column) -> DataFrame:
        """Return rows whose ``measures`` sum to the line totals at the ``group_cols`` grain or any coarser one."""

    def contenders(self, columns: Sequence[str], order_col: str, n: int) -> DataFrame:
        """Return a superset of the top ``n`` lines by ``order_col``, including ties and all lines where it is null."""

    def summaries(
        self, grouping_sets: Sequence[Sequence[str]], **measures: Column
    ) -> list[Summary]:
        """Sum the ``measures`` for each grouping set in a single scan."""


@dataclass(frozen=True)
class Summary:
    """Pre-aggregated sums for one grouping set. Replaces the lines in reports that only subtotal by those columns."""

    sums: LineSource

    def in_years(self, date_col: str, years: Collection[int]) -> Summary:
        return Summary(self.sums.in_years(date_col, years))

    def subtotals(self, group_cols: Sequence[str], **measures: Column) -> DataFrame:
        """Return subtotals as in ``LineSource``. The measures must have been pre-aggregated under the same names."""
        return self.sums.subtotals(group_cols, **{name: col(name) for name in measures})


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions) if conditions else lit(False)


def _sum_by_grouping_sets(
    df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    measures: Mapping[str, Column],
) -> list[DataFrame]:
    keys = list(dict.fromkeys(name for cols in grouping_sets for name in cols))
    # Spark's grouping_id has one bit per key, set to 1 when the grouping set excludes that key.
    grouping_ids = [
        int("".join("0" if key in cols else "1" for key in keys), 2)
        for cols in grouping_sets
    ]
    distinct_sets = list(dict(zip(grouping_ids, grouping_sets, strict=True)).values())
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    staged = stage(
        df.groupingSets(distinct_sets, *keys).agg(grouping_id().alias("_set"), *sums)
    )
    return [
        staged.where(col("_set") == gid).select(*cols, *measures)
        for gid, cols in zip(grouping_ids, grouping_sets, strict=True)
    ]


@dataclass(frozen=True)
class Flat:
    """A ``LineSource`` backed by a flat table."""

    table: DataFrame

    def prepared(self) -> Flat:
        return self

    def where(self, condition: Column) -> Flat:
        return Flat(self.table.where(condition))

    def in_years(self, date_col: str, years: Collection[int]) -> Flat:
        year_filters = [
            expr(
                f"`{date_col}` BETWEEN DATE'{year:04d}-01-01' AND DATE'{year:04d}-12-31'"
            )
            for year in years
        ]
        return self.where(_any_of(year_filters))

    def lines(self, *columns: str) -> DataFrame:
        return self.table.select(*columns)

    def subtotals(self, group_cols: Sequence[str], **measures: Column) -> DataFrame:
        return self.table.select(
            *group_cols, *(measure.alias(name) for name, measure in measures.items())
        )

    def contenders(self, columns: Sequence[str], order_col: str, n: int) -> DataFrame:
        return self.lines(*columns)

    def summaries(
        self, grouping_sets: Sequence[Sequence[str]], **measures: Column
    ) -> list[Summary]:
        return [
            Summary(Flat(sums))
            for sums in _sum_by_grouping_sets(self.table, grouping_sets, measures)
        ]


@dataclass(frozen=True)
class Star:
    """A ``LineSource`` backed by a fact table and its dimensions.

    Attributes:
        read: loads a dimension table on demand.
        has_calendar: whether date keys are looked up in a calendar dimension instead of being parsed as dates.
        keep_unmatched: whether fact rows with no match in a required dimension are kept with nulls instead of dropped.
        slices: the allowed values of each filtered dimension attribute.
        hot_keys: the hashes of frequent values in each fact key column already checked for skew.
    """

    model: StarModel
    fact: DataFrame
    read: Callable[[Table], DataFrame]
    has_calendar: bool = True
    keep_unmatched: bool = False
    slices: Mapping[str, Collection] = field(default_factory=dict)
    hot_keys: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def prepared(self) -> Star:
        """Detect hot keys for all joins in one scan. The result holds under any filter, as filters only remove rows."""
        attributes = [
            name for table in self.model.dimensions for name in table.attributes
        ]
        lookups = self._lookups([*attributes, *self.model.date_keys])
        lookup_hot_keys = zip(lookups, find_hot_keys(self.fact, lookups), strict=True)
        return replace(
            self, hot_keys={lookup.on[0]: keys for lookup, keys in lookup_hot_keys}
        )

    def with_unmatched(self) -> Star:
        return replace(self, keep_unmatched=True)

    def sliced(self, attribute: str, values: Collection) -> Star:
        """Filter to lines whose dimension attribute is in ``values``. The dimension is filtered before the join."""
        if not any(attribute in table.attributes for table in self.model.dimensions):
            raise ValueError(f"{attribute} is not an attribute of any dimension")
        allowed_values = [
            value for value in values if value in self.slices.get(attribute, values)
        ]
        return replace(self, slices={**self.slices, attribute: allowed_values})

    def where(self, condition: Column) -> Star:
        return replace(self, fact=self.fact.where(condition))

    def in_years(self, date_col: str, years: Collection[int]) -> Star:
        key = self.model.date_keys[date_col]
        condition = _any_of(
            [
                col(key).between(year * 10000 + 101, year * 10000 + 1231)
                for year in years
            ]
        )
        if (
            date_col == self.model.partition_date
            and PARTITION_YEAR in self.fact.columns
        ):
            condition &= col(PARTITION_YEAR).isin(list(years))
        if not self.has_calendar:
            condition &= is_day_key(key)
        return self.where(condition)

    def lines(self, *columns: str) -> DataFrame:
        df = self.fact.select(*self._fact_columns(columns))
        return self._with_days(
            apply_lookups(df, self._lookups(columns)), columns
        ).select(*columns)

    def subtotals(self, group_cols: Sequence[str], **measures: Column) -> DataFrame:
        keys = self._fact_columns(group_cols)
        df = self.fact.select(
            *keys, *(measure.alias(name) for name, measure in measures.items())
        )
        if len(keys) == 1:
            # Pre-aggregate to one row per key to avoid join skew. With multiple keys, this barely shrinks the fact.
            df = self._joined(
                df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures)),
                group_cols,
            )
        else:
            df = self._with_days(
                apply_lookups(df, self._lookups(group_cols)), group_cols
            )
        return df.select(*group_cols, *measures)

    def contenders(self, columns: Sequence[str], order_col: str, n: int) -> DataFrame:
        if all(can_broadcast(lookup.table) for lookup in self._lookups(columns)):
            return self.lines(*columns)
        # If n of the top fact rows remain after the dimension joins, rows below the nth value need not be shuffled.
        candidates = (
            self.fact.select(*self._fact_columns(columns))
            .orderBy(desc(order_col))
            .limit(n * _TRIAL_FACTOR)
        )
        top_n = self._joined(candidates, columns).orderBy(desc(order_col)).limit(n)
        match_count, cutoff = top_n.agg(count(order_col), F.min(order_col)).first()
        is_candidate = col(order_col).isNull() | (col(order_col) >= cutoff)
        return (self.where(is_candidate) if match_count == n else self).lines(*columns)

    def summaries(
        self, grouping_sets: Sequence[Sequence[str]], **measures: Column
    ) -> list[Summary]:
        """Aggregate by fact key, so each report joins its own dimensions and is only affected by their orphan keys."""
        keys = [self._fact_columns(cols) for cols in grouping_sets]
        return [
            Summary(replace(self, fact=sums))
            for sums in _sum_by_grouping_sets(self.fact, keys, measures)
        ]

    def _fact_columns(self, columns: Sequence[str]) -> list[str]:
        """Return the fact columns needed to resolve the requested columns and the filtered attributes."""
        foreign_keys = {
            name: table.primary_key
            for table in self.model.dimensions
            for name in table.attributes
        }
        foreign_keys |= self.model.date_keys
        return list(
            dict.fromkeys(
                foreign_keys.get(name, name) for name in (*columns, *self.slices)
            )
        )

    def _lookups(self, columns: Sequence[str]) -> list[Lookup]:
        """Build the dimension lookups for ``columns``. Filtered dimensions come first because they drop rows."""
        how = "left" if self.keep_unmatched else "inner"
        filter_lookups, attribute_lookups = [], []
        for table in self.model.dimensions:
            key = table.primary_key
            selected_cols = [name for name in table.attributes if name in columns]
            filters = [
                col(name).isin(list(self.slices[name]))
                for name in table.attributes
                if name in self.slices
            ]
            if filters:
                filtered_dim = reduce(
                    lambda df, condition: df.where(condition), filters, self.read(table)
                )
                filter_lookups.append(
                    Lookup(filtered_dim.select(key, *selected_cols), [key], "inner")
                )
            elif selected_cols:
                attribute_lookups.append(
                    Lookup(self.read(table).select(key, *selected_cols), [key], how)
                )
        for date_col, key in self.model.date_keys.items():
            if self.has_calendar and date_col in columns:
                date_dim = self.read(self.model.calendar).select(
                    "date_key", "calendar_date"
                )
                attribute_lookups.append(
                    Lookup(date_dim.toDF(key, date_col), [key], how)
                )
        return [
            lookup._replace(hot_keys=self.hot_keys.get(lookup.on[0]))
            for lookup in filter_lookups + attribute_lookups
        ]

    def _joined(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the dimensions without skew handling, for input that cannot contain hot keys."""
        for lookup in self._lookups(columns):
            df = df.join(lookup.table, list(lookup.on), lookup.how)
        return self._with_days(df, columns)

    def _with_days(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        date_keys = {
            date_col: key
            for date_col, key in self.model.date_keys.items()
            if date_col in columns
        }
        if self.has_calendar or not date_keys:
            return df
        if not self.keep_unmatched:
            df = df.where(reduce(and_, map(is_day_key, date_keys.values())))
        return df.withColumns(
            {date_col: date_key_to_date(key) for date_col, key in date_keys.items()}
        )

"""Queries for the eleven business questions, each implemented once for any ``LineSource``.

The grain is one row per order line, so order-level metrics aggregate by order first. Rankings use the rounded output
value, treat nulls as larger than any number, and break ties on the remaining columns so that they are deterministic.
Queries that sort only for display accept ``ordered=False`` to skip the sort's sampling pass and shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc_nulls_first,
    expr,
    when,
    zeroifnull,
)

from tallystar.functions.dates import month_start
from tallystar.functions.money import rounded_ratio, round_to_cents, total
from tallystar.functions.nulls import ascending_sort_keys
from tallystar.operators.star import LineSource, Summary
from tallystar.retail import PROPORTION

# Row-level SQL expression for each additive measure.
_AMOUNTS = {
    "sales": "sales",
    "profit": "profit",
    "discount": "discount",
    "discounts": "int(discount IS NOT NULL)",
    "lines": "1",
}


def _amount_columns(*names: str) -> dict[str, Column]:
    return {name: expr(_AMOUNTS[name]) for name in names}


def _sorted_if(answer: DataFrame, ordered: bool, *sort_keys: Column | str) -> DataFrame:
    return answer.orderBy(*sort_keys) if ordered else answer


def _revenue() -> Column:
    return round_to_cents(F.sum("sales")).alias("revenue")


def _profit() -> Column:
    return round_to_cents(F.sum("profit")).alias("profit")


def top_lines(source: LineSource, n: int = 10) -> DataFrame:
    """Return the top ``n`` order lines by sales. An order can appear more than once."""
    label_columns = ["order_id", "customer_name", "product_name"]
    candidates = source.contenders([*label_columns, "sales"], "sales", n)
    return candidates.orderBy(
        desc_nulls_first("sales"), *ascending_sort_keys(*label_columns)
    ).limit(n)


def top_orders(source: LineSource, n: int = 10) -> DataFrame:
    """Return the top ``n`` orders by revenue. An order ID shared by two customer names counts as two orders."""
    order_keys = ["order_id", "customer_name"]
    return (
        source.lines(*order_keys, "sales")
        .groupBy(*order_keys)
        .agg(_revenue(), count("*").alias("line_count"))
        .orderBy(desc_nulls_first("revenue"), *ascending_sort_keys(*order_keys))
        .limit(n)
    )


def order_count(source: LineSource) -> DataFrame:
    """Return the exact count of distinct order IDs."""
    return source.lines("order_id").agg(count_distinct("order_id").alias("order_count"))


def discounted_losses(
    source: LineSource,
    discount_threshold: Decimal = Decimal("0.5"),
    ordered: bool = True,
) -> DataFrame:
    """Return the lines sold at a loss with a discount above ``discount_threshold``, largest loss first."""
    losses = source.where((col("profit") < 0) & (col("discount") > discount_threshold))
    lines = losses.lines(
        "order_id", "product_name", "sub_category", "discount", "sales", "profit"
    )
    return _sorted_if(lines, ordered, "profit")


def category_margin(source: LineSource | Summary, ordered: bool = True) -> DataFrame:
    """Return revenue, profit and margin per category. Margin uses the unrounded sums and is null without sales."""
    return (
        source.subtotals(["category"], **_amount_columns("sales", "profit"))
        .groupBy("category")
        .agg(
            _revenue(),
            _profit(),
            rounded_ratio(total("profit") * 100, total("sales"), 2).alias("margin_pct"),
        )
        .transform(
            _sorted_if,
            ordered,
            desc_nulls_first("profit"),
            *ascending_sort_keys("category"),
        )
    )


def losing_subcategories(
    source: LineSource | Summary, ordered: bool = True
) -> DataFrame:
    """Return the sub-categories whose unrounded total profit is negative, with their average discount per line."""
    avg_discount = rounded_ratio(total("discount"), F.sum("discounts"), 4).cast(
        PROPORTION
    )
    return (
        source.subtotals(
            ["sub_category"], **_amount_columns("profit", "discount", "discounts")
        )
        .groupBy("sub_category")
        .agg(
            (F.sum("profit") < 0).alias("is_loss"),
            _profit(),
            avg_discount.alias("avg_discount"),
        )
        .where("is_loss")
        .drop("is_loss")
        .transform(_sorted_if, ordered, *ascending_sort_keys("profit", "sub_category"))
    )


def segment_order_value(source: LineSource, ordered: bool = True) -> DataFrame:
    """Return the average order value per customer segment, averaging over orders rather than lines."""
    order_keys = ["segment", "order_id"]
    order_totals = (
        source.lines(*order_keys, "sales")
        .groupBy(*order_keys)
        .agg(total("sales").alias("value"))
    )
    avg_order_value = rounded_ratio(total("value"), count("value"), 4)
    return (
        order_totals.groupBy("segment")
        .agg(count("*").alias("order_count"), avg_order_value.alias("avg_order_value"))
        .transform(
            _sorted_if,
            ordered,
            desc_nulls_first("avg_order_value"),
            *ascending_sort_keys("segment"),
        )
    )


def top_countries(
    source: LineSource, n: int = 5, order_count_threshold: int = 100
) -> DataFrame:
    """Return the top ``n`` countries by revenue among those with more than ``order_count_threshold`` orders."""
    return (
        source.lines("country", "order_id", "sales")
        .groupBy("country")
        .agg(count_distinct("order_id").alias("order_count"), _revenue())
        .where(col("order_count") > order_count_threshold)
        .orderBy(desc_nulls_first("revenue"), *ascending_sort_keys("country"))
        .limit(n)
    )


def yearly_revenue(source: LineSource | Summary, ordered: bool = True) -> DataFrame:
    """Return revenue and profit per order year."""
    return (
        source.subtotals(["order_date"], **_amount_columns("sales", "profit"))
        .groupBy(F.year("order_date").alias("year"))
        .agg(_revenue(), _profit())
        .transform(_sorted_if, ordered, *ascending_sort_keys("year"))
    )


def monthly_revenue(
    source: LineSource | Summary, year: int = 2014, ordered: bool = True
) -> DataFrame:
    """Return monthly revenue for ``year``. Months without orders are omitted."""
    return (
        source.in_years("order_date", [year])
        .subtotals(["order_date"], **_amount_columns("sales"))
        .groupBy(month_start(col("order_date")).alias("month_start"))
        .agg(_revenue())
        .transform(_sorted_if, ordered, "month_start")
    )


def shipping_lag(source: LineSource | Summary, ordered: bool = True) -> DataFrame:
    """Return average days to ship per line, by ship mode. Lines with a null date are counted but not averaged."""
    days_to_ship = datediff("ship_date", "order_date")
    line_count = col("lines")
    avg_days = rounded_ratio(
        F.sum(days_to_ship * line_count),
        F.sum(when(days_to_ship.isNotNull(), line_count)),
        2,
    )
    return (
        source.subtotals(
            ["ship_mode", "order_date", "ship_date"], **_amount_columns("lines")
        )
        .groupBy("ship_mode")
        .agg(
            avg_days.alias("avg_days"),
            zeroifnull(F.sum(line_count)).alias("line_count"),
        )
        .transform(_sorted_if, ordered, *ascending_sort_keys("avg_days", "ship_mode"))
    )


class Question(NamedTuple):
    """A business query and the result column that is summed as its control total.

    ``can_skip_sort`` means the query accepts ``ordered``. If ``summed_by`` is set, the query can run on data
    pre-aggregated by those columns.
    """

    answer: Callable[..., DataFrame]
    control_column: str
    can_skip_sort: bool = False
    summed_by: tuple[str, ...] = ()

    def answer_in_any_order(self, source: LineSource | Summary) -> DataFrame:
        return (
            self.answer(source, ordered=False)
            if self.can_skip_sort
            else self.answer(source)
        )


_BY_PRODUCT = ("category", "sub_category")
_BY_DELIVERY = ("order_date", "ship_date", "ship_mode")

QUESTIONS = {
    "top_lines": Question(top_lines, "sales"),
    "top_orders": Question(top_orders, "revenue"),
    "order_count": Question(order_count, "order_count"),
    "discounted_losses": Question(discounted_losses, "profit", can_skip_sort=True),
    "category_margin": Question(
        category_margin, "revenue", can_skip_sort=True, summed_by=_BY_PRODUCT
    ),
    "losing_subcategories": Question(
        losing_subcategories, "profit", can_skip_sort=True, summed_by=_BY_PRODUCT
    ),
    "segment_order_value": Question(
        segment_order_value, "avg_order_value", can_skip_sort=True
    ),
    "top_countries": Question(top_countries, "revenue"),
    "yearly_revenue": Question(
        yearly_revenue, "revenue", can_skip_sort=True, summed_by=_BY_DELIVERY
    ),
    "monthly_revenue": Question(
        monthly_revenue, "revenue", can_skip_sort=True, summed_by=_BY_DELIVERY
    ),
    "shipping_lag": Question(
        shipping_lag, "avg_days", can_skip_sort=True, summed_by=_BY_DELIVERY
    ),
}


def source_per_question(source: LineSource) -> dict[str, LineSource | Summary]:
    """Map each of the ``QUESTIONS`` to its source, so that queries over additive measures share a single scan."""
    grouping_sets = list(
        dict.fromkeys(
            question.summed_by for question in QUESTIONS.values() if question.summed_by
        )
    )
    summaries = dict(
        zip(
            grouping_sets,
            source.summaries(grouping_sets, **_amount_columns(*_AMOUNTS)),
            strict=True,
        )
    )
    return {
        name: summaries.get(question.summed_by, source)
        for name, question in QUESTIONS.items()
    }

"""Backtest a weekly restocking policy against each product's historical demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.numbers import (
    as_double,
    evaluate_once,
    coalesce_zero,
    safe_divide,
)
from shelfpulse.operators.calendar import Calendar
from shelfpulse.operators.demand import demand_days, align_to_product_master
from shelfpulse.operators.skew import repartition_by_keys

_QUANTITY_FIELDS = ("stock", "covered", "recent", "demand_qty", "lost_qty")


def backtest_restocking(
    lines: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    lead_days: int = 28,
    cover_days: int = 56,
) -> DataFrame:
    """Simulate each product's lost sales, restocks and stock on hand, starting from zero stock.

    Each day, restocks ordered ``lead_days`` earlier arrive, then demand is filled from available
    stock. On Mondays, the inventory position (stock plus open restocks) is topped up to the demand
    of the last ``cover_days``.

    Only four events affect the state: demand, the next Monday review, the arrival of that review's
    restock, and the demand leaving the trailing window. The simulation processes only these, so
    its cost scales with sales rather than calendar length. It is exact for decimal quantities.
    """
    if min(lead_days, cover_days) < 1:
        raise ValueError("lead_days and cover_days must be positive")
    day_index = calendar.position(F.col("day"))
    qty = F.col("qty")
    null = F.lit(None)
    review_index = day_index + F.pmod(-F.weekday("day"), F.lit(7))

    def build_event(
        event_day: Column, demand=null, expired=null, review: bool = False
    ) -> Column:
        return _named_struct(
            at=event_day, wanted=demand, expired=expired, review=F.lit(review)
        )

    event_structs = (
        build_event(day_index, demand=qty),
        build_event(review_index, review=True),
        build_event(review_index + lead_days),
        build_event(day_index + cover_days, expired=qty),
    )
    events = (
        repartition_by_keys(demand_days(lines, calendar), "partkey")
        .select("partkey", F.inline(F.array(*event_structs)))
        .filter(F.col("at") < calendar.days)
        .groupBy("partkey", "at")
        .agg(
            *[coalesce_zero(F.max(name)).alias(name) for name in ("wanted", "expired")],
            F.bool_or("review").alias("review"),
        )
    )
    qty_type = events.schema["wanted"].dataType.simpleString()

    def build_state(open_orders: Column, **metrics: Column) -> Column:
        types = dict.fromkeys(_QUANTITY_FIELDS, qty_type) | {"stock_days": "double"}
        typed_metrics = {
            name: value.cast(types.get(name, "long")) for name, value in metrics.items()
        }
        return _named_struct(
            **typed_metrics,
            open=open_orders.cast(f"array<struct<due: int, qty: {qty_type}>>"),
        )

    def apply_event(state: Column, event: Column) -> Column:
        def compute_next_state(movement: Column) -> Column:
            trailing_demand = state.recent + event.wanted - event.expired
            inventory_position = state.covered - movement.served
            should_reorder = event.review & (trailing_demand > inventory_position)
            open_orders = F.filter(state.open, lambda restock: restock.due > event.at)
            restock = _named_struct(
                due=event.at + lead_days,
                qty=(trailing_demand - inventory_position).cast(qty_type),
            )
            stock_delta = movement.arrived - movement.served
            return build_state(
                F.when(should_reorder, F.array_append(open_orders, restock)).otherwise(
                    open_orders
                ),
                stock=state.stock + stock_delta,
                covered=F.when(should_reorder, trailing_demand).otherwise(
                    inventory_position
                ),
                recent=trailing_demand,
                demand_qty=state.demand_qty + event.wanted,
                lost_qty=state.lost_qty + event.wanted - movement.served,
                stock_days=state.stock_days
                + as_double(stock_delta) * (calendar.days - event.at),
                short_days=state.short_days
                + (movement.served < event.wanted).cast("int"),
                restocks=state.restocks + should_reorder.cast("int"),
            )

        oldest_order = F.get(state.open, 0)
        received_qty = coalesce_zero(
            F.when(oldest_order.due == event.at, oldest_order.qty)
        )
        fulfilled_qty = F.least(state.stock + received_qty, event.wanted)
        return evaluate_once(
            _named_struct(arrived=received_qty, served=fulfilled_qty),
            compute_next_state,
        )

    initial_metrics = dict.fromkeys(
        (*_QUANTITY_FIELDS, "stock_days", "short_days", "restocks"), F.lit(0)
    )
    sorted_events = F.sort_array(
        F.collect_list(F.struct("at", "wanted", "expired", "review"))
    )
    final_states = events.groupBy("partkey").agg(
        F.aggregate(
            sorted_events, build_state(F.array(), **initial_metrics), apply_event
        ).alias("end")
    )
    final_metrics = {name: coalesce_zero(f"end.{name}") for name in initial_metrics}
    return align_to_product_master(final_states, products, calendar).select(
        "partkey",
        as_double(final_metrics["demand_qty"]).alias("demand_qty"),
        as_double(final_metrics["lost_qty"]).alias("lost_qty"),
        safe_divide(
            final_metrics["demand_qty"] - final_metrics["lost_qty"],
            final_metrics["demand_qty"],
        ).alias("fill_rate"),
        final_metrics["short_days"].alias("short_days"),
        final_metrics["restocks"].alias("restocks"),
        safe_divide(final_metrics["stock_days"], calendar.days).alias("avg_stock"),
        as_double(final_metrics["stock"]).alias("closing_stock"),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])

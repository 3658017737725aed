"""Incremental batch refreshes that read only the source files added since the last refresh.

A source with missing files is rejected unless ``expiring`` is set; see :class:`IncrementalSource`.
"""

from __future__ import annotations

from datetime import datetime

from shelfpulse.jobs.customer_state import CustomerState, build_order_events
from shelfpulse.jobs.demand_state import DemandState
from shelfpulse.operators.calendar import Calendar
from shelfpulse.sources import files
from shelfpulse.sources.intake import IncrementalSource
from shelfpulse.sources.tables import Sources


def refresh_demand(
    state: DemandState,
    sources: Sources,
    until: datetime | None = None,
    expiring: bool = False,
) -> None:
    """Update the demand state with unprocessed rows loaded before ``until``, if given."""
    names = sources.names
    columns = {
        names.orders: ["o_orderdate"],
        names.lines: ["l_partkey", "l_shipdate", "l_quantity"],
        names.products: ["p_partkey"],
    }
    reader = IncrementalSource(
        sources, columns, files.join(state.folder, "intake"), expiring
    )
    for batch_id, batch in reader.batches(state.last_batch, until):
        calendar = Calendar.of_orders(batch[names.orders])
        state.add(batch_id, batch[names.lines], batch[names.products], calendar)


def refresh_customers(
    state: CustomerState,
    sources: Sources,
    until: datetime | None = None,
    expiring: bool = False,
) -> None:
    """Update the customer state with unprocessed rows loaded before ``until``, if given."""
    names = sources.names
    columns = {
        names.orders: ["o_orderkey", "o_custkey", "o_orderdate"],
        names.lines: ["l_orderkey", "l_extendedprice", "l_discount"],
        names.customers: ["c_custkey"],
    }
    reader = IncrementalSource(
        sources, columns, files.join(state.folder, "intake"), expiring
    )
    for batch_id, batch in reader.batches(state.last_batch, until):
        state.add(
            batch_id,
            build_order_events(batch[names.orders], batch[names.lines]),
            batch[names.customers],
        )

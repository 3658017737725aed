"""Monthly product sales, restated as late and corrected line items arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpulse.functions.dates import ship_date
from shelfpulse.functions.numbers import line_net_amount, coalesce_zero
from shelfpulse.operators.ordering import CUMULATIVE_FRAME, first_per_group
from shelfpulse.sources import files
from shelfpulse.sources.intake import IncrementalSource
from shelfpulse.sources.tables import LINE_KEY, LOADED_AT, Sources
from shelfpulse.sources.upsert import MergeOnReadTable
from shelfpulse.sources.versioned import VersionedTable

# Maps each total column to the column holding its per-load delta.
TOTAL_TO_DELTA_COLUMNS = {
    "line_count": "line_change",
    "qty": "qty_change",
    "net": "net_change",
}
_INPUT_COLUMNS = (
    *LINE_KEY,
    "l_partkey",
    "l_shipdate",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
)


class SalesRestatement:
    """Maintains three tables in ``folder``: line item states, adjustments and current totals.

    A load consists of the rows in one calendar month of ``loaded_at``. After each load, a line item
    is counted once, using its latest row. Adjustments are append-only: late rows for an already
    published month produce an additional adjustment in the latest published month.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._lines = VersionedTable(spark, files.join(folder, "lines"))
        self._adjustments = VersionedTable(spark, files.join(folder, "adjustments"))
        self._totals = MergeOnReadTable(spark, files.join(folder, "totals"), ["sold"])

    def refresh(
        self, sources: Sources, until: datetime | None = None, expiring: bool = False
    ) -> None:
        """Apply unprocessed line items loaded before ``until``, if given.

        Each table is derived from the previous one, so an interrupted run resumes where it stopped.
        A source with missing files is rejected unless ``expiring`` is set.
        """
        name = sources.names.lines
        last_commit = self._totals.store.latest()
        reader = IncrementalSource(
            sources, {name: _INPUT_COLUMNS}, files.join(self.folder, "intake"), expiring
        )
        for run_id, batch in reader.batches(last_commit and last_commit.batch, until):
            if not self._lines.has_applied(run_id):
                self._lines.append(self._states(batch[name], run_id), run_id)
            if not self._adjustments.has_applied(run_id):
                self._adjustments.append(
                    self._with_totals(self._changes(run_id), run_id), run_id
                )
            run_adjustments = self._adjustments.read().filter(F.col("run") == run_id)
            latest = first_per_group(run_adjustments, ["sold"], [F.desc("load_month")])
            self._totals.replace(latest.select("sold", *TOTAL_TO_DELTA_COLUMNS), run_id)

    def adjustments(self) -> DataFrame:
        """Return totals and deltas for each changed ``load_month``, product and ``ship_month``."""
        return self._adjustments.read().select(
            "load_month",
            "sold.*",
            *TOTAL_TO_DELTA_COLUMNS,
            *TOTAL_TO_DELTA_COLUMNS.values(),
        )

    def totals(self) -> DataFrame:
        """Return current totals per product and ``ship_month``; null keys form their own groups."""
        return self._totals.read().select("sold.*", *TOTAL_TO_DELTA_COLUMNS)

    def _states(self, lines: DataFrame, run_id: int) -> DataFrame:
        """Return the latest state of each line item in each load month that contains it."""
        load_month = F.trunc(F.col(LOADED_AT).cast("date"), "month")
        if run_id:
            last_published_month = (
                self._adjustments.read().agg(F.max("load_month")).scalar()
            )
            load_month = F.greatest(load_month, last_published_month)
        states = lines.select(
            *LINE_KEY,
            LOADED_AT,
            load_month.alias("load_month"),
            F.struct(
                "l_partkey", F.trunc(ship_date(), "month").alias("ship_month")
            ).alias("sold"),
            coalesce_zero("l_quantity").alias("qty"),
            coalesce_zero(line_net_amount()).alias("net"),
            F.lit(run_id).alias("run"),
        )
        return first_per_group(states, [*LINE_KEY, "load_month"], [F.desc(LOADED_AT)])

    def _changes(self, run_id: int) -> DataFrame:
        """Compute a run's deltas by adding each new state and retracting the one it supersedes.

        A state applies only if it is newer than all previous states of the same line item.
        """
        states = self._lines.read()
        if run_id:
            incoming_keys = states.filter(F.col("run") == run_id).select(*LINE_KEY)
            key_range = incoming_keys.agg(
                F.min("l_orderkey"), F.max("l_orderkey")
            ).first()
            states_in_range = states.filter(F.col("l_orderkey").between(*key_range))
            states = states_in_range.join(incoming_keys, list(LINE_KEY), "left_semi")

        def build_delta(state: Column, sign: int) -> Column:
            amounts = F.lit(sign), sign * state["qty"], sign * state["net"]
            deltas = [
                amount.alias(name)
                for amount, name in zip(amounts, TOTAL_TO_DELTA_COLUMNS.values())
            ]
            return F.when(
                state.isNotNull(), F.struct(state["sold"].alias("sold"), *deltas)
            )

        new_state = F.struct(LOADED_AT, "sold", "qty", "net")
        previous_state = F.col("replaced")
        preceding_window = Window.partitionBy(*LINE_KEY).orderBy("run", LOADED_AT)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            states.withColumn("replaced", F.max(new_state).over(preceding_window))
            .filter(F.col("run") == run_id)
            .filter(
                previous_state.isNull() | (previous_state[LOADED_AT] < F.col(LOADED_AT))
            )
            .select(
                "load_month",
                F.inline(
                    F.array(build_delta(new_state, 1), build_delta(previous_state, -1))
                ),
            )
            .filter(F.col("sold").isNotNull())
            .groupBy("load_month", "sold")
            .agg(*[F.sum(name).alias(name) for name in TOTAL_TO_DELTA_COLUMNS.values()])
            .filter(
                " OR ".join(f"{name} != 0" for name in TOTAL_TO_DELTA_COLUMNS.values())
            )
        )

    def _with_totals(self, deltas: DataFrame, run_id: int) -> DataFrame:
        running_window = (
            Window.partitionBy("sold")
            .orderBy("load_month")
            .rowsBetween(*CUMULATIVE_FRAME)
        )
        totals = {
            name: F.sum(delta).over(running_window)
            for name, delta in TOTAL_TO_DELTA_COLUMNS.items()
        }
        if run_id:
            deltas = deltas.join(self._totals.read(), "sold", "left")
            totals = {
                name: coalesce_zero(name) + running_delta
                for name, running_delta in totals.items()
            }
        return deltas.withColumns(totals | {"run": F.lit(run_id)})

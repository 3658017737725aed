"""SCD Type 2 history built from a stream of extract rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.operators.extracts import EXTRACT_TS
from shelfpulse.operators.ordering import ascending, first_per_group, with_time_block
from shelfpulse.operators.scd2 import HistorySpec, has_key
from shelfpulse.operators.timeline import chain
from shelfpulse.sources import files
from shelfpulse.sources.scratch import workspace
from shelfpulse.sources.tables import LOADED_AT
from shelfpulse.sources.upsert import COMPACTION_INTERVAL, MergeOnReadTable
from shelfpulse.sources.versioned import VersionedTable
from shelfpulse.streaming.runner import run_idempotent_batches


class ExtractHistoryJob:
    """Merges extract rows into an SCD2 history by extract time, including late-arriving rows.

    A late row can split an existing version, and when that version resumes depends on rows that
    showed no change on arrival. Each batch therefore appends one row per key and extract to
    ``observations``, then rebuilds and writes the history of the affected keys only, using the most
    recently loaded row per key and extract.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: HistorySpec,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self.folder, self.spec = folder, spec
        self.observations = VersionedTable(spark, files.join(folder, "observations"))
        self.history = MergeOnReadTable(
            spark, files.join(folder, "history"), spec.keys, fold_every
        )

    def run(self, extracts: DataFrame, every: str | None = None) -> StreamingQuery:
        """Merge the available extract rows, or keep running with trigger interval ``every``."""
        return run_idempotent_batches(
            extracts.filter(has_key(self.spec)), self._apply, self.folder, every
        )

    def read(self) -> DataFrame:
        """Return the stored SCD2 history."""
        return self.history.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.history.has_applied(batch_id):
            return
        keys = list(self.spec.keys)
        dedup_order = [F.desc(LOADED_AT), *ascending(*self.spec.compare)]

        def deduplicate(df: DataFrame) -> DataFrame:
            return first_per_group(df, [*keys, EXTRACT_TS], dedup_order)

        if not self.observations.has_applied(batch_id):
            self.observations.append(deduplicate(batch_df), batch_id)
        observations_df = self.observations.read()
        with workspace(batch_df.sparkSession) as stage:
            if self.observations.version().number > 0:
                affected_keys_df = batch_df.select(*keys).distinct()
                observations_df = stage(
                    deduplicate(
                        observations_df.join(affected_keys_df, keys, "left_semi")
                    )
                )
            states_df = (
                with_time_block(observations_df, EXTRACT_TS)
                .withColumn(self.spec.start, F.col(EXTRACT_TS))
                .drop(EXTRACT_TS, LOADED_AT)
            )
            self.history.replace(chain(states_df, self.spec), batch_id)

"""Daily incremental load of newly archived events."""

import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    input_file_name,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from eventpipe import record
from eventpipe.functions.utc import to_micros, start_of_day, utc_day
from eventpipe.operators.cleaning import clean
from eventpipe.plans.archive import read_events
from eventpipe.sources.archives import ObjectArchive
from eventpipe.sources.files import Location

# Loads are scheduled daily at 13:09 UTC.
DUE_AFTER_MIDNIGHT = timedelta(hours=13, minutes=9)

LOADED_SCHEMA = {"object_key": "string", "load_date": "date"} | record.CLEAN_SCHEMA


def due_time(run_date: date) -> datetime:
    """Return the scheduled load time for ``run_date``. It covers events stored before this cutoff."""
    return start_of_day(run_date) + DUE_AFTER_MIDNIGHT


def load_date(stored_at: Column | str) -> Column:
    """Return the date of the first load scheduled strictly after ``stored_at``."""
    micros_to_midnight = to_micros(timedelta(days=1) - DUE_AFTER_MIDNIGHT)
    return utc_day(timestamp_micros(unix_micros(stored_at) + micros_to_midnight))


@dataclass(frozen=True)
class DailyLoad:
    """A cleaned table partitioned by load date, with manifests of fully processed source files."""

    spark: SparkSession
    path: str

    def run(
        self, archive: ObjectArchive, run_date: date, now: datetime | None = None
    ) -> None:
        """Append events that are due by ``run_date`` and not yet loaded, catching up on missed runs.

        A source file is reread until all its events are due, so a late-arriving event is loaded by
        the next run, under its own load date. Events whose keys are already loaded, after a failed
        run or because their day was recompacted, are skipped. Source files must not be modified in
        place.
        """
        if due_time(run_date) > (now or datetime.now(UTC)):
            raise ValueError(
                f"The load of {run_date} is not due yet and would miss events."
            )
        pending_files = set(archive.objects().inputFiles()) - self._finished_files()
        self._runs().make_folder()
        if not pending_files:
            return

        objects = archive.objects_in(pending_files).withColumn(
            "load_date", load_date("stored_at")
        )
        is_due = col("load_date") <= run_date
        epoch_day = unix_date("load_date")
        due_days, unfinished_files = (
            objects.withColumn("file", input_file_name())
            .agg(
                collect_set(when(is_due, epoch_day)),
                collect_set(when(~is_due, col("file"))),
            )
            .first()
        )
        new_objects = objects.filter(is_due)
        loaded_events = self.read().filter(epoch_day.isin(due_days))
        if not loaded_events.isEmpty():
            new_objects = new_objects.join(
                loaded_events, ["load_date", "object_key"], "left_anti"
            )

        passthrough_cols = ["object_key", "load_date"]
        cleaned_events = clean(
            read_events(new_objects, passthrough_cols), passthrough_cols
        )
        cleaned_events.write.partitionBy("load_date").parquet(self.path, mode="append")
        manifest = "\n".join(sorted(pending_files.difference(unfinished_files)))
        (self._runs() / f"{run_date}-{uuid.uuid4().hex}").write_text(manifest)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(record.to_ddl(LOADED_SCHEMA))
            .parquet(self.path)
            .select(*LOADED_SCHEMA)
        )

    def _finished_files(self) -> set[str]:
        runs_dir = self._runs()
        return {
            file
            for name in runs_dir.names()
            for file in (runs_dir / name).read_text().splitlines()
        }

    def _runs(self) -> Location:
        return Location(self.spark, self.path) / "_runs"

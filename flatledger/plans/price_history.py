"""The stored SCD Type 2 price history and the metadata that tracks its merged snapshot dates.

Active and closed versions are stored in separate folders. A merge rewrites the active versions and appends
one folder of newly closed ones; previously closed versions are neither read nor written. Data and
metadata are committed atomically, so an interrupted run cannot lose a snapshot or apply it twice.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatledger import schemas
from flatledger.operators import history_care, versioning
from flatledger.operators.keyed import filter_by_dates
from flatledger.operators.quality import QualityError, require_non_null
from flatledger.operators.versioning import MergeReport, Snapshot
from flatledger.runtime import run_in_parallel
from flatledger.sources.versioned_table import Version, VersionedTable

_LOG = logging.getLogger(__name__)
_COLUMNS = schemas.get_column_types(schemas.HISTORY)
_MERGE_RESULT_SCHEMA = schemas.schema(**_COLUMNS, **versioning.MERGE_METADATA_COLUMNS)
_CLOSED_PARTITION = "false"
_EPOCH = date(1970, 1, 1)
_MAX_END_DATE_EXPR = "unix_date(date(max(effective_to) FILTER (WHERE NOT is_active)))"


class LateSnapshotError(Exception):
    """Raised when a snapshot predates the last merged one and cannot be merged incrementally."""


@dataclass(frozen=True)
class _CommitMetadata:
    """Metadata stored with each commit. Date keys are ISO strings; `built_on` is the last merge's base commit number.

    Ids in the range (`last_id`, `id_limit`] are unallocated. `last_ends` maps folders of closed versions
    to their latest end date, in days since the Unix epoch.
    """

    merged: dict[str, dict] = field(default_factory=dict)
    skipped: dict[str, list[str]] = field(default_factory=dict)
    last_id: int = 0
    id_limit: int = versioning.MAX_ID
    closed_versions: int = 0
    last_ends: dict[str, int] = field(default_factory=dict)
    built_on: int | None = None
    ready: bool = False


class PriceHistory:
    """The price history table at `path`. Every change creates a new commit, and earlier commits remain readable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path, schemas.HISTORY, slice_by="is_active")

    def read(
        self, version: Version | None = None, since: date | None = None
    ) -> DataFrame:
        """Read active and closed versions. Filtering on `is_active` prunes the other partition's folders.

        With `since`, skip folders known to contain no version in effect on or after that date.
        """
        version = version or self.table.version()
        folders = version.folders.get(_CLOSED_PARTITION, [])
        if since is not None:
            expired = {
                folder
                for folder, end in self._notes(version).last_ends.items()
                if end <= (since - _EPOCH).days
            }
            folders = [folder for folder in folders if folder not in expired]
        active_df = self.table.read([True], version).withColumn("is_active", lit(True))
        closed_df = self.table.scan(folders, schemas.HISTORY).withColumn(
            "is_active", lit(False)
        )
        return active_df.unionByName(closed_df)

    def merged_days(self, version: Version | None = None) -> dict[date, MergeReport]:
        """Return the report for each merged date, in ascending date order."""
        reports = self._notes(version).merged
        return {
            date.fromisoformat(day): MergeReport(**report)
            for day, report in sorted(reports.items())
        }

    def skipped_days(self) -> dict[date, list[str]]:
        """Return the failed rules for each skipped date that has not since been merged."""
        metadata = self._notes()
        unmerged_days = sorted(metadata.skipped.keys() - metadata.merged.keys())
        return {date.fromisoformat(day): metadata.skipped[day] for day in unmerged_days}

    def counts_after(self, day: date) -> tuple[int, int]:
        """Return the active and total version counts after all merges through `day`, even if `day` had no merge."""
        reports = self.merged_days()
        if prior_reports := [
            report for merged_day, report in reports.items() if merged_day <= day
        ]:
            return (
                prior_reports[-1].active_after_merge,
                prior_reports[-1].total_in_history,
            )
        if not reports:
            return tuple(
                self.read().selectExpr("count_if(is_active)", "count(*)").first()
            )
        first = reports[min(reports)]
        closed_count = first.closed_missing + first.closed_changed
        return (
            first.active_after_merge + closed_count - first.inserted,
            first.total_in_history - first.inserted,
        )

    def is_ready(self) -> bool:
        """Return whether marts can be built: the history exists and its last merge, if any, passed reconciliation."""
        return self._notes().ready

    def seed(self, history_df: DataFrame) -> None:
        """Initialise the table from an external history, overwriting any existing data."""
        required = [
            name
            for name in schemas.HISTORY.names
            if name not in schemas.OPTIONAL_COLUMNS
        ]
        self._replace(
            require_non_null(self.table.conform(history_df), required),
            _CommitMetadata(ready=True),
            keep_ids=False,
        )

    def merge(
        self, stage_df: DataFrame, calendar: Sequence[Snapshot] | None = None
    ) -> dict[date, MergeReport]:
        """Merge the snapshots in `stage_df`, or only those in `calendar`, in a single commit.

        Dates that are already merged are not reprocessed; their stored reports are returned.
        """
        calendar = (
            versioning.build_snapshot_calendar(stage_df)
            if calendar is None
            else calendar
        )
        if (draft := self.draft_merge(stage_df, calendar)) is not None:
            self.table.publish(draft)
        reports = self.merged_days(draft)
        return {snapshot.day: reports[snapshot.day] for snapshot in calendar}

    def draft_merge(
        self, stage_df: DataFrame, calendar: Sequence[Snapshot]
    ) -> Version | None:
        """Write the merge result without committing it. Return None if there is nothing to merge."""
        current = self.table.version()
        merged = self.merged_days(current)
        pending = [snapshot for snapshot in calendar if snapshot.day not in merged]
        if pending and merged and pending[0].day < max(merged):
            raise LateSnapshotError(
                f"{pending[0].day} is older than {max(merged)}, which is merged already"
            )
        return self._merge_onto(current, stage_df, pending) if pending else None

    def take_in_late(self, stage_df: DataFrame, day: date) -> None:
        """Backfill a late-arriving snapshot in date order.

        Merges are replayed from the last commit with no snapshot after `day`, so `stage_df`
        must also contain the snapshots merged since that commit.
        """
        current = base = self.table.version()
        merged = self.merged_days(current)
        if day in merged:
            return
        while any(merged_day > day for merged_day in self.merged_days(base)):
            if (parent := self._notes(base).built_on) is None:
                raise LateSnapshotError(
                    f"no state from before {day} is left; rebuild the history instead"
                )
            base = self.table.version(parent)

        replay_days = merged.keys() - self.merged_days(base).keys()
        calendar = versioning.build_snapshot_calendar(
            filter_by_dates(stage_df, [day, *replay_days])
        )
        staged_days = {snapshot.day for snapshot in calendar}
        if missing_days := replay_days - staged_days:
            raise LateSnapshotError(
                f"the snapshot of {min(missing_days)} is needed to take in {day}"
            )
        if day in staged_days:
            self._publish_instead(current, self._merge_onto(base, stage_df, calendar))

    def rebuild(self, stage_df: DataFrame) -> DataFrame:
        """Rebuild the history from only the snapshots in `stage_df` and return it with `opened_on`."""
        current = self.table.version()
        rebuilt = self._merge_onto(
            Version(0), stage_df, versioning.build_snapshot_calendar(stage_df)
        )
        if not rebuilt.notes["ready"]:
            raise QualityError(
                "the rebuilt history's active versions differ in number from the last snapshot"
            )
        self._publish_instead(current, rebuilt)
        return self.table.scan(
            rebuilt.all_folders, schemas.schema(opened_on=schemas.DATE, **_COLUMNS)
        )

    def roll_back(self, cutoff_date: date) -> DataFrame:
        """Restore the history as of the end of `cutoff_date` and return it with `reopened`.

        The previous commit remains readable, and later snapshots can be merged again.
        """
        current = self.table.version()
        metadata = self._notes(current)
        merged = {
            day: report
            for day, report in metadata.merged.items()
            if day <= str(cutoff_date)
        }
        skipped = {
            day: rules
            for day, rules in metadata.skipped.items()
            if day <= str(cutoff_date)
        }
        ready = not merged or merged[max(merged)]["passed"]
        new_metadata = replace(
            metadata, merged=merged, skipped=skipped, built_on=None, ready=ready
        )
        self._replace(
            history_care.roll_back_history(self.read(current), cutoff_date),
            new_metadata,
            keep_ids=True,
        )
        return self.table.scan(
            self.table.version().all_folders,
            schemas.schema(**_COLUMNS, reopened=schemas.BOOLEAN),
        )

    def corrections_since(self, baseline: Version) -> DataFrame:
        """Return the versions removed and added since `baseline`. Folders shared by both commits are not read."""
        old = set(baseline.all_folders)
        new = set(self.table.version().all_folders)
        return history_care.diff_histories(
            *(
                self.table.scan(folders, schemas.HISTORY)
                for folders in (old - new, new - old)
            )
        )

    def record_skipped(self, failed_rules: dict[date, list[str]]) -> None:
        """Record skipped dates and the rules they failed."""
        current = self.table.version()
        existing = self._notes(current).skipped
        skipped = existing | {str(day): rules for day, rules in failed_rules.items()}
        if skipped != existing:
            self.table.publish(current.followed_by({}, skipped=skipped))

    def _notes(self, version: Version | None = None) -> _CommitMetadata:
        return _CommitMetadata(**(version or self.table.version()).notes)

    def _replace(
        self, history_df: DataFrame, metadata: _CommitMetadata, keep_ids: bool
    ) -> None:
        current = self.table.version()
        new_folders = self.table.write(history_df)
        stored_df = self.table.scan(new_folders.values(), schemas.HISTORY)
        closed_count, max_id, last_end = stored_df.selectExpr(
            "count_if(NOT is_active)", "coalesce(max(id), 0)", _MAX_END_DATE_EXPR
        ).first()
        last_id, id_limit = (
            (metadata.last_id, metadata.id_limit)
            if keep_ids
            else versioning.find_free_id_range(stored_df, max_id)
        )
        last_ends = _max_end_date_by_folder(new_folders, last_end)
        metadata = replace(
            metadata,
            last_id=last_id,
            id_limit=id_limit,
            closed_versions=closed_count,
            last_ends=last_ends,
        )
        self.table.publish(
            current.followed_by(new_folders, current.folders, **asdict(metadata))
        )

    def _merge_onto(
        self, base: Version, stage_df: DataFrame, calendar: Sequence[Snapshot]
    ) -> Version:
        base_metadata = self._notes(base)
        active_df = self.table.read([True], base)
        new_folders = self.table.write(
            versioning.merge_snapshots(
                active_df, stage_df, calendar, base_metadata.last_id
            )
        )

        # Reconcile against the written files so that the counts validate what readers will see.
        stored_df = self.table.scan(new_folders.values(), _MERGE_RESULT_SCHEMA)
        staged_counts = {snapshot.day: snapshot.rows for snapshot in calendar}
        max_new_id_expr = f"coalesce(max(id) FILTER (WHERE opened_on IS NOT NULL), {base_metadata.last_id:d}L)"
        reports, (max_id, last_end) = run_in_parallel(
            self.spark,
            lambda: versioning.reconcile(
                stored_df, staged_counts, base_metadata.closed_versions
            ),
            stored_df.selectExpr(max_new_id_expr, _MAX_END_DATE_EXPR).first,
        )
        if max_id > base_metadata.id_limit:
            raise QualityError(
                "the range of free ids is used up; seed the history anew to find another"
            )
        for day, report in reports.items():
            _LOG.log(
                logging.INFO if report.passed else logging.WARNING,
                "%s: %s",
                day,
                report,
            )
        closed_count = sum(
            report.closed_missing + report.closed_changed for report in reports.values()
        )
        return base.followed_by(
            new_folders,
            replaced=[True],
            merged=base_metadata.merged
            | {str(day): asdict(report) for day, report in reports.items()},
            last_id=max_id,
            closed_versions=base_metadata.closed_versions + closed_count,
            last_ends=base_metadata.last_ends
            | _max_end_date_by_folder(new_folders, last_end),
            built_on=base.number,
            ready=not reports or reports[max(reports)].passed,
        )

    def _publish_instead(self, current: Version, draft: Version) -> None:
        """Supersede the current commit with a draft based on an earlier one, preserving the skipped dates."""
        metadata = draft.notes | {"skipped": self._notes(current).skipped}
        self.table.publish(Version(current.number + 1, draft.folders, metadata))


def _max_end_date_by_folder(
    new_folders: dict[str, str], last_end: int | None
) -> dict[str, int]:
    return {} if last_end is None else {new_folders[_CLOSED_PARTITION]: last_end}

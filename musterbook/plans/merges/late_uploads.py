"""Incrementally update the roster and the combined table as late and replacement uploads arrive.

Each upload is decoded and cleaned once into *facts*: the records that can be derived from that file alone.
Cross-file operations (deduplicating signatures, reconciling op-eds across trackers, linking to the roster) are keyed
by name. A load therefore recomputes only the affected names: those in its own files, those in the files it
supersedes or withdraws, and those that gain or lose a roster match.

Facts depend on the manual rules, which grow over time. When the rules change, a load reprocesses the stored report
rows without rereading the uploads, and recomputes the names whose facts changed.
"""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.errors import DataCheckError
from musterbook.folders import Folder
from musterbook.operators.columns import union_by_name
from musterbook.operators.dedupe import keep_last
from musterbook.operators.joins import left_semi_join, left_anti_join
from musterbook.operators.lookups import Lookup
from musterbook.plans.annual import input_marker
from musterbook.plans.engagements.campaigns import outreach_press_rows
from musterbook.plans.engagements.combined import all_mentions
from musterbook.plans.engagements.from_csv import COMBINED_INPUTS
from musterbook.plans.engagements.linking import PERSON_COLUMNS, link
from musterbook.plans.engagements.petitions import (
    PARTICIPATION_KEY,
    to_petition_mentions,
    report_files_without_total,
    signatures,
)
from musterbook.plans.engagements.press import (
    to_press_mentions,
    reconcile_appearances,
    union_press_sources,
)
from musterbook.plans.roster.build import build_roster
from musterbook.plans.uploads.conversion import (
    TARGET,
    UPLOAD_ORDER,
    current_files,
    decode_listed,
    named_uploads,
    staged_sheet_rows,
)
from musterbook.plans.uploads.ingest import load_recognized
from musterbook.session import run_concurrently
from musterbook.sources.drop_folders import list_uploads
from musterbook.sources.reports import Reports, table_path
from musterbook.sources.stored_table import VersionedTable
from musterbook.workspace import (
    resolve_output_folder,
    release,
    quarantine_rows,
    stage,
    write_table,
)

# The columns of the combined table.
ENGAGEMENT_COLUMNS = (
    *PERSON_COLUMNS,
    "engagement_type",
    "engagement_desc",
    "engagement_date",
    "status",
    "department",
    "quarter_label",
)

# The days of December on which a new load begins.
LOAD_DAYS = (1, 8, 15)

# Marks a full refresh: the load's facts cover all current files and replace the facts of earlier loads.
_ALL_FACTS = "_ALL_FACTS"


class RunningYear:
    """Stores one year's roster and combined table, updated by incremental loads numbered from 0.

    A load writes only under ``loads/<number>`` and is committed once its changes reach the combined table, so a failed
    load has no visible effect and can be retried. Its folder records ``files_not_loaded``, ``files_superseded``
    (replaced across loads or withdrawn), petition ``files_without_total`` and a snapshot of its ``rules``.

    Rules and settings may change between loads. However, a ``file_name`` rule that changes an earlier upload's target
    name is rejected: it could reactivate a superseded version whose rows were never stored.
    """

    def __init__(self, reports: Reports, folder: str):
        self._reports = reports
        self._spark = reports.spark
        self._folder = folder
        self._copies = VersionedTable(
            reports.spark, f"{folder}/combined", ENGAGEMENT_COLUMNS
        )

    @property
    def loads(self) -> int:
        """The number of committed loads, which is also the next load number."""
        return len(list(takewhile(self._copies.has_version, count())))

    def roster(self) -> DataFrame:
        """Return the roster as of the latest committed load."""
        return self._read("roster", range(self.loads)[-1:])

    def combined(self) -> DataFrame:
        """Return the combined table as of the latest committed load."""
        active_rows = self._copies.read().filter("copies > 0")
        return active_rows.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).select(*ENGAGEMENT_COLUMNS)

    def change_log(self) -> DataFrame:
        """Return each row whose count changed in a load, with ``load_no``, ``rows_before`` and ``rows_after``."""
        return self._read("changes", range(self.loads))

    def apply(self, load_no: int, uploads: DataFrame) -> None:
        """Ingest the next load from ``uploads``, which has the ``raw_exports`` schema. Committed loads are skipped."""
        if load_no > self.loads:
            raise DataCheckError(
                f"load {load_no} cannot be applied before load {self.loads}"
            )
        if load_no == self.loads:
            named_files = named_uploads(self._reports.replacing(raw_exports=uploads))
            sheet_rows = staged_sheet_rows(named_files)
            self._refuse_known_files(load_no, current_files(sheet_rows))
            self._take_in(named_files, sheet_rows)

    def catch_up(self, drop_dir: str, withdraw_deleted: bool = False) -> DataFrame:
        """Ingest new or modified files under ``drop_dir``, and return the resulting changes.

        A rule change triggers a load even without new files. Ingested files can be safely deleted unless
        ``withdraw_deleted`` is set. In that case the store mirrors the folder: deleting a file removes its rows and
        reactivates the latest remaining version, and a restored file is ingested again.
        """
        load_no = self.loads
        listing = list_uploads(self._spark, drop_dir)
        available_files, deleted_files = (
            listing.withColumn("file_id", F.xxhash64("file_id", "changed_at")),
            None,
        )
        pending_files = (
            left_anti_join(
                available_files, self._read("files", range(load_no)), ["file_id"]
            )
            if load_no
            else available_files
        )
        if load_no and withdraw_deleted:
            active_files = self._read("current_files", [load_no - 1])
            deleted_files = left_anti_join(active_files, available_files, ["file_id"])
            pending_files = union_by_name(
                pending_files,
                left_anti_join(
                    self._latest_known(available_files), active_files, ["file_id"]
                ),
            )
        change_flags = (
            files is not None and not files.isEmpty()
            for files in (pending_files, deleted_files)
        )
        if not load_no or self._has_other_rules() or any(change_flags):
            self._take_in(
                *decode_listed(self._reports, pending_files, drop_dir), deleted_files
            )
        release(listing)
        return self.change_log().filter(F.col("load_no") == load_no)

    def _latest_known(self, available_files: DataFrame) -> DataFrame:
        """For each target name, return the latest available file that an earlier load read successfully."""
        readable_files = self._read("files", range(self.loads)).filter(
            "outcome NOT IN ('unreadable', 'skipped')"
        )
        known_files = named_uploads(
            self._reports.replacing(
                raw_exports=left_semi_join(available_files, readable_files, ["file_id"])
            )
        )
        return keep_last(known_files, TARGET, UPLOAD_ORDER).select(
            *available_files.columns
        )

    def _take_in(
        self,
        uploads: DataFrame,
        sheet_rows: DataFrame,
        deleted_files: DataFrame | None = None,
    ) -> None:
        load_no = self.loads
        folder = self._load_folder(self.loads)
        full_refresh = self._has_other_rules()
        if full_refresh:
            self._refuse_renamed_uploads(load_no)
        (files, tables), superseded = run_concurrently(
            self._spark,
            lambda: load_recognized(uploads, sheet_rows, COMBINED_INPUTS, folder),
            lambda: self._settle_versions(
                load_no, current_files(sheet_rows), deleted_files
            ),
        )
        get_current_reports = partial(self._current_reports, load_no, superseded)
        input_reports = (
            get_current_reports(*COMBINED_INPUTS)
            if full_refresh
            else self._reports.replacing(**tables)
        )
        roster, *_ = run_concurrently(
            self._spark,
            # A name's id depends on the other names, so always rebuild the roster from all current roster files.
            lambda: write_table(
                build_roster(get_current_reports("roster_prior", "roster_current")),
                f"{folder}/roster",
            ),
            lambda: write_table(
                _build_facts(input_reports).withColumn("load_no", F.lit(load_no)),
                f"{folder}/facts",
            ),
            lambda: write_table(self._reports["manual_rules"], f"{folder}/rules"),
            lambda: write_table(files.drop("header_row", "names"), f"{folder}/files"),
            lambda: report_files_without_total(
                tables["petitions"], f"{folder}/files_without_total"
            ),
        )
        self._table_folder("rules", load_no).mark(self._rules_marker)
        if full_refresh:
            self._table_folder("facts", load_no).mark(_ALL_FACTS)
        changes = self._restate(load_no, roster, superseded, full_refresh)
        self._copies.upsert(
            changes.selectExpr(*ENGAGEMENT_COLUMNS, "rows_after AS copies"),
            version=load_no,
        )
        superseded.release()
        release(files, sheet_rows)

    @cached_property
    def _rules_marker(self) -> str:
        return input_marker(self._reports.settings, self._reports["manual_rules"])

    def _has_other_rules(self) -> bool:
        """Return whether the rules or settings have changed since the last committed load."""
        return self.loads > 0 and not self._table_folder("rules", self.loads - 1).has(
            self._rules_marker
        )

    def _refuse_renamed_uploads(self, load_no: int) -> None:
        ingested_files = (
            self._read("files", range(load_no)).select("file_name").distinct()
        )
        previous_reports = Reports.of_rules(self._read("rules", [load_no - 1]))
        old_names, new_names = (
            named_uploads(reports.replacing(raw_exports=ingested_files))
            for reports in (previous_reports, self._reports)
        )
        if renamed := new_names.subtract(old_names).sort("file_name").first():
            raise DataCheckError(
                f"the rules now give the earlier upload {renamed.file_name} the clean name {renamed.target_name};"
                " undo that file_name rule, or start in a new folder"
            )

    def _refuse_known_files(self, load_no: int, incoming_files: DataFrame) -> None:
        if load_no and (
            duplicate := incoming_files.join(
                self._read("files", range(load_no)), "file_id", "left_semi"
            ).first()
        ):
            raise DataCheckError(
                f"load {load_no} holds file {duplicate.file_id}, which an earlier load has taken in"
            )

    def _settle_versions(
        self, load_no: int, incoming_files: DataFrame, deleted_files: DataFrame | None
    ) -> Lookup:
        """Resolve file versions and return the last load that superseded or withdrew each file.

        An incoming upload may be older than the stored version.
        """
        folder = self._load_folder(load_no)
        candidates = incoming_files
        if load_no:
            candidates = union_by_name(
                incoming_files, self._read("current_files", [load_no - 1])
            )
        remaining_files = (
            candidates
            if deleted_files is None
            else left_anti_join(candidates, deleted_files, ["file_id"])
        )
        active_files = write_table(
            keep_last(remaining_files, TARGET, UPLOAD_ORDER), f"{folder}/current_files"
        )
        superseded_files = left_anti_join(
            candidates, active_files, ["file_id"]
        ).withColumn("load_no", F.lit(load_no))
        quarantine_rows(
            superseded_files.drop("cell_count"),
            f"{folder}/files_superseded",
            "file(s) are superseded or withdrawn",
        )
        return Lookup(
            self._read("files_superseded", range(load_no + 1))
            .groupBy("file_id")
            .agg(F.max("load_no"))
        )

    def _current_reports(
        self, load_no: int, superseded: Lookup, *report_names: str
    ) -> Reports:
        """Build the requested reports from stored rows, excluding superseded files."""

        def read_current_rows(report: str) -> DataFrame:
            source_load_no = F.regexp_extract(
                "_metadata.file_path", r".*/loads/(\d+)/tables/", 1
            ).cast("int")
            df = self._read(
                table_path("tables", report), range(load_no + 1)
            ).withColumn("load_no", source_load_no)
            return (
                _with_validity_end(df, superseded)
                .filter("until IS NULL")
                .drop("load_no", "until")
            )

        return self._reports.replacing(
            **{report: read_current_rows(report) for report in report_names}
        )

    def _facts_as_of(self, load_no: int, superseded: Lookup) -> DataFrame:
        """Read the facts built under a load's rules. ``until`` is the load in which each fact expired, if any."""
        refresh_loads = (
            number
            for number in range(load_no, 0, -1)
            if self._table_folder("facts", number).has(_ALL_FACTS)
        )
        return _with_validity_end(
            self._read("facts", range(next(refresh_loads, 0), load_no + 1)), superseded
        )

    def _restate(
        self, load_no: int, roster: DataFrame, superseded: Lookup, full_refresh: bool
    ) -> DataFrame:
        """Write the load's changes. Facts and stored rows for unaffected names are filtered out on read."""
        facts = self._facts_as_of(load_no, superseded)
        if full_refresh:
            previous_facts = self._facts_as_of(load_no - 1, superseded).filter(
                f"until IS NULL OR until = {load_no}"
            )
            changed = _find_changed_names(previous_facts, facts)
        else:
            changed = facts.filter(f"{load_no} IN (load_no, until)")
        last_two_rosters = self._read("roster", range(load_no + 1)[-2:])
        roster_changes = (
            last_two_rosters.groupBy("member_id", "full_name")
            .count()
            .filter("count = 1")
        )
        affected_names = union_by_name(
            changed.select("full_name"), roster_changes.select("full_name")
        )
        affected_lookup = Lookup(
            affected_names.select(F.xxhash64("full_name"), F.lit(True)).distinct()
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            return affected_lookup.add_to(
                df.withColumn("name", F.xxhash64("full_name")), "name", "touched"
            ).filter("touched")

        active_facts = stage(
            filter_affected_rows(facts.filter("until IS NULL")), "facts"
        )
        mentions = stage(_extract_mentions(active_facts), "mentions")
        count_dfs = [
            link(mentions, roster).selectExpr(
                *ENGAGEMENT_COLUMNS, "0L AS before", "1L AS after"
            )
        ]
        if load_no:
            previous_changes = filter_affected_rows(self.change_log())
            count_dfs.append(
                previous_changes.selectExpr(
                    *ENGAGEMENT_COLUMNS,
                    "rows_after - rows_before AS before",
                    "0L AS after",
                )
            )
        sums = (F.sum(side).alias(f"rows_{side}") for side in ("before", "after"))
        row_counts = (
            union_by_name(*count_dfs)
            .groupBy(*ENGAGEMENT_COLUMNS)
            .agg(*sums)
            .select(F.lit(load_no).alias("load_no"), "*")
        )
        changes = write_table(
            row_counts.filter("rows_before != rows_after"),
            f"{self._load_folder(load_no)}/changes",
        )
        affected_lookup.release()
        release(active_facts, mentions)
        return changes

    def _load_folder(self, load_no: int) -> str:
        return f"{self._folder}/loads/{load_no:06d}"

    def _table_folder(self, table: str, load_no: int) -> Folder:
        return Folder(self._spark, f"{self._load_folder(load_no)}/{table}")

    def _read(self, table: str, load_numbers: Sequence[int]) -> DataFrame:
        if not load_numbers:
            raise FileNotFoundError(f"no load has been finished in {self._folder} yet")
        return self._spark.read.parquet(
            *(f"{self._load_folder(load_no)}/{table}" for load_no in load_numbers)
        )


def restate_after_late_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the year's uploads incrementally through December, and return the engagement change log.

    The initial load covers all uploads before December and is excluded from the returned log. The final load is
    replayed on a new store instance to simulate a restart, and must be a no-op.
    """
    reports = Reports.open(spark, data_dir)
    open_store = partial(
        RunningYear,
        reports,
        resolve_output_folder(spark, output_dir, "restate_after_late_uploads"),
    )
    start_dates = [date(reports.settings.year, 12, day) for day in LOAD_DAYS]
    upload_load_no = sum(
        (F.col("modified_at").cast("date") >= start_date).cast("int")
        for start_date in start_dates
    )
    for load_no in (*range(len(start_dates) + 1), len(start_dates)):
        open_store().apply(
            load_no, reports["year_uploads"].filter(upload_load_no == load_no)
        )
    return open_store().change_log().filter("load_no > 0")


def _with_validity_end(df: DataFrame, superseded: Lookup) -> DataFrame:
    """Add ``until``, the load in which each row expired. It is null for active rows, including re-ingested ones."""
    return superseded.add_to(df, "file_id", "until").withColumn(
        "until", F.expr("if(until >= load_no, until, NULL)")
    )


def _build_facts(reports: Reports) -> DataFrame:
    facts_by_kind = {
        "mention": all_mentions(
            reports, "gathering", "grant", "newsletter", "campaign"
        ),
        "signature": signatures(reports)
        .select("file_id", *PARTICIPATION_KEY)
        .withColumnRenamed("signer", "full_name"),
        "appearance": union_press_sources(reports),
        "outreach": outreach_press_rows(reports),
    }
    return union_by_name(
        *(df.withColumn("kind", F.lit(kind)) for kind, df in facts_by_kind.items())
    )


def _find_changed_names(
    previous_facts: DataFrame, current_facts: DataFrame
) -> DataFrame:
    """Return the names whose facts differ between the two inputs. Only one checksum per name and task is shuffled."""

    def compute_signed_hashes(facts: DataFrame, sign: int) -> DataFrame:
        row_hash = F.xxhash64(
            F.to_json(F.struct(*facts.drop("load_no", "until").columns))
        )
        return facts.select(
            "full_name", (row_hash.cast("decimal(19)") * sign).alias("weight")
        )

    checksum_diffs = (
        union_by_name(
            compute_signed_hashes(previous_facts, -1),
            compute_signed_hashes(current_facts, 1),
        )
        .groupBy("full_name")
        .agg(F.sum("weight").alias("balance"))
    )
    return checksum_diffs.filter("balance != 0")


def _extract_mentions(facts: DataFrame) -> DataFrame:
    signature_facts = facts.filter("kind = 'signature'").withColumnRenamed(
        "full_name", "signer"
    )
    press_facts = union_by_name(
        reconcile_appearances(facts.filter("kind = 'appearance'")),
        facts.filter("kind = 'outreach'"),
    )
    mentions = union_by_name(
        facts.filter("kind = 'mention'"),
        to_petition_mentions(signature_facts),
        to_press_mentions(press_facts),
    )
    return mentions.select(
        *(name for name in ENGAGEMENT_COLUMNS if name in mentions.columns)
    )

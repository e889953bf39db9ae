"""Row-level lineage from the activity sources to the engagement rows they produce."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.errors import DataCheckError
from musterbook.operators.columns import union_by_name
from musterbook.operators.dedupe import keep_first
from musterbook.operators.positions import POSITION
from musterbook.plans.engagements.campaigns import campaign_mentions
from musterbook.plans.engagements.combined import stage_mentions_and_roster
from musterbook.plans.engagements.gatherings import gathering_mentions
from musterbook.plans.engagements.grants import grant_mentions
from musterbook.plans.engagements.linking import is_member, link
from musterbook.plans.engagements.newsletters import newsletter_mentions
from musterbook.plans.engagements.petitions import (
    PARTICIPATION_KEY,
    SUBTOTAL,
    is_above_total,
    is_signature,
    forward_fill_signers,
)
from musterbook.plans.engagements.press import (
    is_tracked_oped,
    get_reconciled_appearances,
)
from musterbook.session import run_concurrently
from musterbook.sources.reports import Reports
from musterbook.workspace import stage, stage_with_metrics

_SOURCE_ROW_KEY = ("source_table", *POSITION)


def source_row_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of the combined table each source row produces, or why it produces none.

    Rows with no output are 'merged' (a duplicate signature, or an op-ed also in the press log), 'no_total' (the
    petition file may be truncated), 'structure' (subtotals and trailers), 'excluded' (cancelled or non-athlete)
    or 'incomplete'. Raises ``DataCheckError`` if the totals do not reconcile with the combined table.
    """
    reports = Reports.open(spark, data_dir)
    petitions = stage(
        forward_fill_signers(reports).select(
            *POSITION, *PARTICIPATION_KEY, "total_row"
        ),
        "petition-rows",
    )
    lineage, (mentions, roster) = run_concurrently(
        spark,
        lambda: stage(_get_mention_lineage(reports, petitions), "traced"),
        lambda: stage_mentions_and_roster(reports),
    )
    linked = link(lineage, roster).select(*_SOURCE_ROW_KEY, "member_id")
    counts = {
        "engagement_rows": F.count("member_id"),
        "member_rows": F.count_if(is_member()),
    }
    row_status = (
        F.when(counts["engagement_rows"] > 0, "used")
        .otherwise(F.max("reason"))
        .alias("fate")
    )
    count_columns = [count.alias(name) for name, count in counts.items()]
    ledger_rows = (
        union_by_name(_get_exclusion_reasons(reports, petitions), linked)
        .groupBy(*_SOURCE_ROW_KEY)
        .agg(row_status, *count_columns)
    )
    (ledger, ledger_totals), combined_totals = run_concurrently(
        spark,
        lambda: stage_with_metrics(
            ledger_rows,
            "ledger",
            **{name: F.zeroifnull(F.sum(name)) for name in counts},
        ),
        lambda: link(mentions, roster).agg(*count_columns).first().asDict(),
    )
    if ledger_totals != combined_totals:
        raise DataCheckError(
            f"the ledger accounts for {ledger_totals}, but the combined table holds {combined_totals}"
        )
    return ledger


def _get_mention_lineage(reports: Reports, petitions: DataFrame) -> DataFrame:
    """Return each mention's name and source row key. A petition participation maps to its first signature."""
    signatures = petitions.filter(is_signature()).select(*POSITION, *PARTICIPATION_KEY)
    mentions_by_table = [
        ("gatherings", gathering_mentions(reports)),
        ("newsletters", newsletter_mentions(reports)),
        (
            "petitions",
            keep_first(signatures, PARTICIPATION_KEY, POSITION).withColumnRenamed(
                "signer", "full_name"
            ),
        ),
        ("form_responses", grant_mentions(reports)),
        ("campaign_contacts", campaign_mentions(reports)),
    ]
    appearances = get_reconciled_appearances(reports).select(
        *_SOURCE_ROW_KEY, "full_name"
    )
    return union_by_name(
        appearances,
        *(
            _tag_source_table(table, mentions, F.col("full_name"))
            for table, mentions in mentions_by_table
        ),
    )


def _get_exclusion_reasons(reports: Reports, petitions: DataFrame) -> DataFrame:
    """Return every source row with the ``reason`` to report if it produces no engagement."""
    default_reason = F.lit("incomplete")
    is_structural_row = ~is_above_total() | (F.col("signer") == SUBTOTAL)
    non_signature_reason = F.when(F.isnull("total_row"), "no_total").when(
        is_structural_row, "structure"
    )
    reasons = {
        "gatherings": default_reason,
        "newsletters": F.lit("excluded"),
        "petitions": F.when(is_signature(), "merged").otherwise(non_signature_reason),
        "press_placements": default_reason,
        "form_responses": F.when(is_tracked_oped(), "merged").when(
            F.isnotnull("person_name"), "excluded"
        ),
        "campaign_contacts": default_reason,
    }
    tables = reports.replacing(petitions=petitions)
    return union_by_name(
        *(
            _tag_source_table(
                name, tables[name], F.coalesce(reason, default_reason).alias("reason")
            )
            for name, reason in reasons.items()
        )
    )


def _tag_source_table(table_name: str, df: DataFrame, value: Column) -> DataFrame:
    return df.select(F.lit(table_name).alias("source_table"), *POSITION, value)

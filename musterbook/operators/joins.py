"""Joins that hold up when one key has a third of all rows. Unless said otherwise, a missing key equals a missing key.

``salted_join``, ``grid_join`` and ``anti_join`` deal with frequent keys in the plan itself, on any session. They read
the keys once more for that, so stage costly input. The other joins are shaped so that adaptive execution can split
frequent keys, which it does only if both sides come straight out of a shuffle. Null-safe keys see to that, because
they never share the partitioning of a ``groupBy`` just before or after the join. No join runs a job to be built.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.columns import quote_columns, union_by_name
from musterbook.operators.partitions import shuffle_partitions

# A key gets one lane for so many of its rows, up to one for each partition.
ROWS_PER_SALT_BUCKET = 100

# This bounds what is broadcast. Any key beyond the most frequent so many has less than 0.1% of the rows.
MOST_SALTED_KEYS = 1_000

# Cells go to partitions by hash, so it takes several for each to fill them evenly.
CELLS_PER_PARTITION = 4


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner, left, semi or anti join on equally named keys, which appear once in the result.

    Put the side that may hold a hot key on the left: only an inner join can split both.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    equal = F.expr(
        " AND ".join(
            f"{quote_columns(key)} <=> {quote_columns(other)}"
            for key, other in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), equal, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    by: Column,
    how: str = "left",
) -> DataFrame:
    """A left or inner lookup in ``table`` that splits frequent keys over many tasks, whatever the session's settings.

    The rows of such a key are dealt into lanes ``by`` a value that varies among them, and the table's rows for it are
    copied into each lane. Null keys match nothing. The keys of ``rows`` are read twice, so stage costly ones. A
    stream cannot be counted beforehand; the size of its batches bounds its keys.
    """
    if rows.isStreaming:
        return rows.join(table, list(keys), how)
    lanes = F.expr(
        f"least(ceil(_rows / {ROWS_PER_SALT_BUCKET}), {shuffle_partitions(rows)}) AS _lanes"
    )
    salts = F.broadcast(_find_hot_keys(rows, keys).select(*keys, lanes))

    def laned(side: DataFrame, lane: Column) -> DataFrame:
        return (
            join_on(side, salts, keys, "left").withColumn("_lane", lane).drop("_lanes")
        )

    own_lane = F.pmod(F.xxhash64(by), F.expr("coalesce(_lanes, 1)"))
    each_lane = F.expr("explode(sequence(0, coalesce(_lanes, 1) - 1))")
    return (
        laned(rows, own_lane)
        .join(laned(table, each_lane), [*keys, "_lane"], how)
        .drop("_lane")
    )


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner, left or full join that splits keys that are frequent on either side or on both.

    Such a key becomes a grid. Left rows are dealt to its lines and right rows to its columns, and each is copied along
    its own, so every pair meets in exactly one cell. Rows are dealt by all their columns: keep one that tells them
    apart. Whether the key has partners is known from the counts, so a cell that stays half empty adds no unpaired row.
    """
    grids = F.broadcast(_compute_salt_grids(left, right, keys))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        cell = {
            f"_{own}_lane": F.pmod(
                F.xxhash64(row_as_value(rows)), F.expr(f"greatest(_{own}_lanes, 1)")
            ),
            f"_{other}_lane": F.expr(
                f"explode(sequence(0, greatest(_{other}_lanes, 1) - 1))"
            ),
            f"_{own}_has_partners": F.expr(f"zeroifnull(_{other}_lanes) > 0"),
        }
        placed = join_on(rows, grids, keys, "left").withColumns(cell)
        return placed.withColumn(
            "_cell", F.struct(*keys, "_left_lane", "_right_lane")
        ).select(
            "_cell",
            f"_{own}_has_partners",
            *(name for name in rows.columns if name not in keys),
        )

    joined = dealt(left, "left", "right").join(
        dealt(right, "right", "left"), "_cell", how
    )
    kept = joined.filter(
        "_left_has_partners IS NOT NULL AND _right_has_partners IS NOT NULL"
        " OR NOT coalesce(_left_has_partners, _right_has_partners)"
    )
    return kept.select("_cell.*", "*").select(
        *dict.fromkeys([*left.columns, *right.columns])
    )


def skew_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """``missing_from``, with frequent keys settled first. Their rows are then kept or dropped where they lie."""
    frequent = F.broadcast(_find_hot_keys(rows, keys).select(*keys))
    found = F.broadcast(
        join_on(others.select(*keys), frequent, keys, "left_semi").distinct()
    )
    settled = join_on(
        join_on(rows, frequent, keys, "left_semi"), found, keys, "left_anti"
    )
    return union_by_name(
        settled,
        left_anti_join(join_on(rows, frequent, keys, "left_anti"), others, keys),
    )


def row_as_value(rows: DataFrame) -> Column:
    """All columns as one value, for dealing rows into lanes when no single column tells them apart."""
    return F.expr(f"struct({quote_columns(*rows.columns)})")


def left_semi_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows whose key occurs in ``others``, however often."""
    return join_on(rows, others.select(*keys).distinct(), keys, "left_semi")


def left_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows whose key does not occur in ``others``."""
    return join_on(rows, others.select(*keys).distinct(), keys, "left_anti")


def with_match_flag(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """All rows, with a boolean column that says whether their key occurs in ``others``."""
    known = others.select(*keys, F.lit(True).alias(flag)).distinct()
    return join_on(rows, known, keys, "left").withColumn(flag, F.col(flag).isNotNull())


def skew_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every pair of rows with equal keys and the unpaired left rows, when either side may hold a hot key.

    An outer join cannot split its right side, so the result is put together from an inner join, which can, and a
    search for unpaired rows. The search reads the same columns as the join, so that the two share earlier shuffles.
    """
    present = right.groupBy(*keys).agg(
        F.max(F.hash(row_as_value(right))).alias("_present")
    )
    unpaired = (
        join_on(left, present, keys, "left").filter("_present IS NULL").drop("_present")
    )
    return union_by_name(join_on(left, right, keys), unpaired)


def fill_nulls_from(
    rows: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls from the ``source`` row with the same key, and add the columns that ``rows`` lack.

    ``source`` must hold each key once, and a null key finds nothing. No value that is present is overwritten.
    """
    shared = {
        name: f"_patch_{name}"
        for name in source.columns
        if name in rows.columns and name not in keys
    }
    joined = salted_join(
        rows, source.withColumnsRenamed(shared), keys, row_as_value(rows)
    )
    filled = {name: F.coalesce(name, patch) for name, patch in shared.items()}
    return joined.withColumns(filled).select(
        *dict.fromkeys([*rows.columns, *source.columns])
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows > {ROWS_PER_SALT_BUCKET}")
    )
    return counts.orderBy(F.desc("_rows"), *keys).limit(MOST_SALTED_KEYS)


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The lanes on each side, none where it has no rows, of the keys with most pairs. Square cells copy fewest rows."""
    sides = union_by_name(
        left.select(*keys, F.lit(1).alias("_left")),
        right.select(*keys, F.lit(1).alias("_right")),
    )
    counts = sides.groupBy(*keys).agg(
        *(F.count(side).cast("double").alias(side) for side in ("_left", "_right"))
    )
    by_work = counts.filter(f"_left + _right > {ROWS_PER_SALT_BUCKET}").orderBy(
        F.expr("-(_left + 1) * (_right + 1)"), *keys
    )
    cells = CELLS_PER_PARTITION * shuffle_partitions(left)
    edge = f"greatest({ROWS_PER_SALT_BUCKET}, sqrt(_left * _right / {cells}), _left / {cells}, _right / {cells})"
    lanes = (
        F.expr(f"ceil({side} / {edge}) AS {side}_lanes") for side in ("_left", "_right")
    )
    return by_work.limit(MOST_SALTED_KEYS).select(*keys, *lanes)

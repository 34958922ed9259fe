"""Running totals and positions in a global order, computed without putting a whole group in one task.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one task, which
does not scale when a key (one model's scores, one table's rows) holds billions of rows.
Instead the order is cut into bins whose bounds are fixed by the value alone. Bin sums, added up
where the rows lie, make a small table that says what comes before each bin; the rows are shuffled
once, by key and bin, and each bin is summed on its own. Who needs only some positions
sends only the bins that hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.session import checkpoint_dir

BIN = "_bin"
#: Bins per factor e of the ordering value. Values of one key rarely span many factors, so a key has thousands of bins.
SCORE_BINS, POSITION_BINS = 512, 1 << 14


def stable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def order_bin(value: Column, detail: int) -> Column:
    """A whole number that never falls as ``value`` rises: even steps close to 0, even ratios beyond. NaN is the largest."""
    value = value.cast("double")
    size = F.least(F.log1p(F.abs(value) * 2 ** 20) * detail, F.lit(1e12))
    found = F.when(F.isnan(value), F.lit(1 << 60)).otherwise(F.floor(F.signum(value) * size))
    return F.coalesce(found, F.lit(0))  # never null, so joins on it add no filter and both sides share one shuffle


def _before_each_bin(binned: DataFrame, keys: list[str], values: dict[str, Column], descending: bool = False) -> DataFrame:
    """One row per key and bin: for each value its sum in all bins before, ``_before_name``, and in all bins, ``all_name``."""
    sums = binned.groupBy(*keys, BIN).agg(*[F.sum(value).alias(f"_sum_{name}") for name, value in values.items()])
    in_order = Window.partitionBy(*keys).orderBy(F.col(BIN).desc() if descending else F.col(BIN))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*keys, BIN,
                       *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_before_{name}") for name in values],
                       *[F.sum(f"_sum_{name}").over(Window.partitionBy(*keys)).alias(f"all_{name}") for name in values])


def running_totals(df: DataFrame, order: str, values: dict[str, Column], keys: list[str] | None = None,
                   descending: bool = False, prefix: str = "cum_", detail: int = SCORE_BINS) -> DataFrame:
    """Add, for each name in ``values``, the inclusive running total ``prefix + name`` and the key's total ``all_name``.

    Totals run over rows in the order of a number column without nulls, within each combination of ``keys``
    (few distinct values expected: models, folds). Rows tied in ``order`` get
    consecutive totals in an arbitrary order, so ties should be aggregated first unless they are identical copies.
    """
    keys = list(keys or [])
    binned = df.withColumn(BIN, order_bin(F.col(order), detail))
    joined = binned.join(_before_each_bin(binned, keys, values, descending), [*keys, BIN])
    within = Window.partitionBy(*keys, BIN).orderBy(F.col(order).desc() if descending else F.col(order)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        *df.columns, *[(F.col(f"_before_{name}") + F.sum(value).over(within)).alias(prefix + name) for name, value in values.items()],
        *[f"all_{name}" for name in values])


def _numbered(binned: DataFrame, order: str, keys: list[str], bins: DataFrame) -> DataFrame:
    """Rows in the given ``bins(keys, bin, _before_n)`` with their ``position``; other rows are dropped where they lie."""
    within = Window.partitionBy(*keys, BIN).orderBy(order)
    return (binned.join(F.broadcast(bins.select(*keys, BIN, "_before_n")), [*keys, BIN])
            .withColumn("position", F.col("_before_n") + F.row_number().over(within) - 1).drop(BIN, "_before_n"))


def first_rows(df: DataFrame, order: str, count: int) -> DataFrame:
    """The first ``count`` rows in the order of a number column, with their ``position`` from 0."""
    binned = df.withColumn(BIN, order_bin(F.col(order), POSITION_BINS))
    bins = _before_each_bin(binned, [], {"n": F.lit(1)}).where(F.col("_before_n") < count)
    return _numbered(binned, order, [], bins).where(F.col("position") < count)


def rows_at(df: DataFrame, order: str, wanted: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The rows at the positions of ``wanted(keys, position, ...)``, counted from 0 in ``order`` within ``keys``.

    ``wanted`` may name a position several times, and gets its row each time; positions beyond the end get none.
    Only rows in bins with a wanted position are shuffled and sorted.
    """
    keys = list(keys or [])
    binned = df.withColumn(BIN, order_bin(F.col(order), POSITION_BINS))
    bins = _before_each_bin(binned, keys, {"n": F.lit(1)})
    # Bins and wanted positions in one order: the last bin that starts at or before a position holds it.
    starts = bins.select(*keys, F.col("_before_n").alias("position"), BIN, "_before_n", F.lit(False).alias("wanted"))
    marks = starts.unionByName(wanted.select(*keys, "position", F.lit(True).alias("wanted")).distinct(), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("position", "wanted")
    holding = (marks.select(*keys, "wanted", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in (BIN, "_before_n")])
               .where("wanted").drop("wanted").distinct())
    return _numbered(binned, order, keys, holding).join(wanted, [*keys, "position"])

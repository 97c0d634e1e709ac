"""Chronological train/test splits and expanding-window cross-validation folds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from meterflow.functions.values import alias_columns, percent
from meterflow.operators.groups import Groups
from meterflow.operators.leakage import LeakageError
from meterflow.operators.quantiles import order_statistics
from meterflow.operators.timeline import POSITION, SIZE, Timeline, order_groups
from meterflow.settings import N_FOLDS, TRAIN_SHARE
from meterflow.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
VALIDATE = "validate"

Rank = Callable[[Column], Column]


def is_train() -> Column:
    """Return whether a row is in the training set."""
    return col("split") == TRAIN


def is_test() -> Column:
    """Return whether a row is in the test set."""
    return col("split") == TEST


def _train_size(n: Column, share: float) -> Column:
    if not 0 < share < 1:
        raise ValueError(f"The training share must lie between 0 and 1, not {share}")
    return floor(n * float(share))


def _split_label(train_condition: Column) -> Column:
    return when(train_condition, TRAIN).otherwise(TEST)


def split_timeline(timeline: Timeline, share: float = TRAIN_SHARE) -> Timeline:
    """Mark the first ``split_index`` = floor(share * n) rows of each group as training rows."""
    index = _train_size(col(SIZE), share)
    return timeline.with_columns(
        {"split_index": index, "split": _split_label(col(POSITION) < index)}
    )


def held_out(timeline: Timeline) -> Timeline:
    """Return the test rows of a split timeline as a new timeline."""
    return timeline.skip(col("split_index"))


def split_at_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    share: float = TRAIN_SHARE,
) -> DataFrame:
    """Split like ``split_timeline``, but without row positions, to avoid shuffling large groups.

    ``order_by`` must start with a timestamp column and be unique within each group.
    """
    with_bounds_df = _with_boundaries(
        df, keys, order_by, {"_first_test": lambda n: _train_size(n, share)}
    )
    return with_bounds_df.withColumn(
        "split", _split_label(struct(*order_by) < col("_first_test"))
    ).select(*df.columns, "split")


def split_at_cutoff(
    df: DataFrame, keys: Sequence[str], share: float = TRAIN_SHARE
) -> DataFrame:
    """Split each group at ``cutoff_ts``, the timestamp at rank floor(share * n). Ties go to test."""
    with_bounds_df = _with_boundaries(
        df, keys, ["ts"], {"_cutoff": lambda n: _train_size(n, share)}
    )
    cutoff = col("_cutoff.ts")
    return with_bounds_df.select(
        *df.columns,
        cutoff.alias("cutoff_ts"),
        _split_label(col("ts") < cutoff).alias("split"),
    )


def fold_timeline(timeline: Timeline, n_folds: int = N_FOLDS) -> DataFrame:
    """Return each row once per expanding-window fold it is in, with ``fold`` and ``fold_role``.

    Each of the last ``n_folds`` segments of floor(n / (n_folds + 1)) rows is the validation set of
    one fold, which trains on all earlier rows. Groups with too few rows are dropped.
    """
    starts = [_validation_start(fold, n_folds)(col(SIZE)) for fold in range(n_folds)]
    n_starts_reached = sum((col(POSITION) >= start).cast("int") for start in starts)
    df = timeline.with_columns({"_n": col(SIZE), "_passed": n_starts_reached}).rows
    return _assign_folds(df, n_folds).drop("_n", "_passed")


def fold_at_ranks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign folds like ``fold_timeline``, but without positions, to avoid shuffling large groups."""
    starts = {
        f"_start{fold}": _validation_start(fold, n_folds) for fold in range(n_folds)
    }
    n_starts_reached = sum(
        (struct(*order_by) >= col(start)).cast("int") for start in starts
    )
    with_bounds_df = _with_boundaries(df, keys, order_by, starts).withColumn(
        "_passed", n_starts_reached
    )
    return _assign_folds(with_bounds_df, n_folds).select(
        *df.columns, "fold", "fold_role"
    )


def _validation_start(fold: int, n_folds: int) -> Rank:
    return lambda n: n - (n_folds - fold) * floor(n / (n_folds + 1))


def _assign_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Assign each row to validation in fold ``_passed - 1`` and to training in all later folds.

    ``_passed`` is the number of validation sets that start at or before the row.
    """
    validation_fold = col("_passed") - 1
    folds = sequence(greatest(validation_fold, lit(0)), lit(n_folds - 1))
    return (
        df.filter(col("_n") > n_folds)
        .withColumn("fold", explode(folds))
        .withColumn(
            "fold_role", when(col("fold") == validation_fold, VALIDATE).otherwise(TRAIN)
        )
    )


def _with_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rank_fns: Mapping[str, Rank],
) -> DataFrame:
    """Add the group size ``_n`` and the ``order_by`` values at each named rank to every row."""

    def build_boundary_aggs(position: Column, n: Column) -> dict[str, Column]:
        values_at_ranks = {
            name: F.max(when(position == rank_fn(n), struct(*order_by)))
            for name, rank_fn in rank_fns.items()
        }
        return {"_n": F.max(n), **values_at_ranks}

    groups = Groups.of(df, keys)

    def attach_to_small_groups(subset_df: DataFrame) -> DataFrame:
        timeline = order_groups(Groups(groups.keys, subset_df, None), order_by)
        return timeline.attach(build_boundary_aggs(col(POSITION), col(SIZE))).rows

    def attach_to_large_groups(subset_df: DataFrame) -> DataFrame:
        day = col(order_by[0]).cast("date")
        order_stats_df = order_statistics(
            groups, order_by, day, lambda n: [fn(n) for fn in rank_fns.values()]
        )
        bounds_df = order_stats_df.groupBy(*keys).agg(
            *alias_columns(build_boundary_aggs(col("_rank"), col("_n")))
        )
        # Materialize the boundaries so that re-reading the result costs only a scan.
        return groups.lookup_large(
            subset_df, bounds_df if keys else materialize(bounds_df, "ranks")
        )

    return groups.route(attach_to_small_groups, attach_to_large_groups).rows


def audit_split(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report train/test sizes and time ranges, and whether training ends strictly before testing."""
    train_ts = when(is_train(), col("ts"))
    test_ts = when(is_test(), col("ts"))
    return df.groupBy(*keys).agg(
        *alias_columns(
            {
                "n_train": count_if(is_train()),
                "n_test": count_if(is_test()),
                "test_pct": percent(count_if(is_test()), count("*")),
                "train_start": F.min(train_ts),
                "train_end": F.max(train_ts),
                "test_start": F.min(test_ts),
                "test_end": F.max(test_ts),
                "is_causal": F.max(train_ts) < F.min(test_ts),
            }
        )
    )


def check_split_order(audit_df: DataFrame, allow_ties: bool = False) -> None:
    """Raise ``LeakageError`` if any ``audit_split`` row shows training overlapping the test period.

    A positional split may put equal timestamps in both sets; ``allow_ties`` permits that.
    """
    train_end = col("train_end")
    test_start = col("test_start")
    overlap = audit_df.filter(
        train_end > test_start if allow_ties else train_end >= test_start
    ).first()
    if overlap:
        raise LeakageError(
            f"Training doesn't end before testing starts: {overlap.asDict()}"
        )

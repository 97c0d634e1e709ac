"""Evaluate alerts against the utility's plausibility verdicts.

A reading may have several verdicts, and every reading-verdict pair counts. The pairs are never
materialized: verdicts are pre-aggregated per timestamp, and the counts are joined to each reading
as the weights ``n_verdicts``, ``n_failed`` (label -1) and ``n_passed`` (label 1).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from meterflow.functions.values import (
    is_set,
    alias_columns,
    percent,
    ratio,
    ratio_or_zero,
)
from meterflow.operators.reports import explode_rows, aggregate_report
from meterflow.settings import IMPLAUSIBLE, LABEL_D2, PLAUSIBLE


def _verdict_conditions(label: str) -> dict[str, Column]:
    verdict = col(label)
    return {
        "n_verdicts": verdict.isNotNull(),
        "n_failed": verdict == IMPLAUSIBLE,
        "n_passed": verdict == PLAUSIBLE,
    }


def count_verdicts(
    verdicts_df: DataFrame, keys: Sequence[str] = ("series_id",), label: str = LABEL_D2
) -> DataFrame:
    """Count total, failed and passed verdicts for each key and timestamp that has a verdict."""
    counts = {
        name: count_if(condition)
        for name, condition in _verdict_conditions(label).items()
    }
    return (
        verdicts_df.filter(col(label).isNotNull())
        .groupBy(*keys, "ts")
        .agg(*alias_columns(counts))
    )


def with_verdicts(
    df: DataFrame,
    verdicts_df: DataFrame,
    columns: Iterable[str],
    keys: Sequence[str] = ("series_id",),
    label: str = LABEL_D2,
) -> DataFrame:
    """Return the keys, timestamp, ``columns`` and verdict weights of rows that have a verdict.

    Duplicate rows are also collapsed into counts before the join, so repeated timestamps on either
    side don't cause join fan-out.
    """
    deduped_df = df.groupBy(*keys, "ts", *columns).agg(count("*").alias("_copies"))
    weights = {name: col(name) * col("_copies") for name in _verdict_conditions(label)}
    joined_df = deduped_df.join(count_verdicts(verdicts_df, keys, label), [*keys, "ts"])
    return joined_df.withColumns(weights).drop("_copies")


def with_own_verdict(
    df: DataFrame, label: str = LABEL_D2, row_weight: Column | int = 1
) -> DataFrame:
    """Add the ``with_verdicts`` weights from each row's own verdict, scaled by ``row_weight``."""
    weights = {
        name: condition.cast("bigint") * row_weight
        for name, condition in _verdict_conditions(label).items()
    }
    return df.filter(col(label).isNotNull()).withColumns(weights)


def aggregate_verdict_pairs(
    df: DataFrame,
    verdicts_df: DataFrame,
    columns: Sequence[str],
    label_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    keys: Sequence[str] = ("series_id",),
) -> DataFrame:
    """Compute counts or sums over all row-verdict pairs, by ``columns`` and ``label_cols``."""
    join_keys = [*keys, "ts"]
    joined_df = (
        df.groupBy(*join_keys, *columns)
        .agg(*alias_columns(aggregates))
        .join(
            verdicts_df.groupBy(*join_keys, *label_cols).agg(
                count("*").alias("_copies")
            ),
            join_keys,
        )
    )
    weighted_sums = {name: F.sum(col(name) * col("_copies")) for name in aggregates}
    return joined_df.groupBy(*columns, *label_cols).agg(*alias_columns(weighted_sums))


def verdict_name(label: str) -> Column:
    """Map a label to ``implausible``, ``missing`` (null) or ``plausible`` (any other value)."""
    name_expr = when(col(label) == IMPLAUSIBLE, "implausible").otherwise("plausible")
    return when(col(label).isNull(), "missing").otherwise(name_expr)


def sum_weight_where(weight_col: str, condition: Column | None = None) -> Column:
    """Sum a weight column over the rows matching ``condition``, returning 0 if none match."""
    matched_weight = (
        col(weight_col) if condition is None else when(condition, col(weight_col))
    )
    return coalesce(F.sum(matched_weight), lit(0))


def alert_metrics(flag: Column) -> dict[str, Column]:
    """Build aggregates for one flag: confusion matrix counts, rates, precision, recall and F1.

    Implausible is the positive class, and a null flag counts as no alert. A ratio with a zero
    denominator is null.
    """
    n_pairs = sum_weight_where("n_verdicts")
    n_positives = sum_weight_where("n_failed")
    n_alerts = sum_weight_where("n_verdicts", flag)
    tp = sum_weight_where("n_failed", flag)
    return {
        "n_rows": n_pairs,
        "n_implausible": n_positives,
        "n_alerts": n_alerts,
        "tn": n_pairs - n_positives - n_alerts + tp,
        "fp": n_alerts - tp,
        "fn": n_positives - tp,
        "tp": tp,
        "implausible_pct": percent(n_positives, n_pairs),
        "alert_pct": percent(n_alerts, n_pairs),
        "precision": ratio(tp, n_alerts),
        "recall": ratio(tp, n_positives),
        "f1": ratio(2 * tp, n_alerts + n_positives),
    }


def score_detectors(
    weighted_df: DataFrame, keys: Sequence[str], flag_cols: Mapping[str, str]
) -> DataFrame:
    """Compute ``alert_metrics`` per group and ``detector``. Flag columns must be boolean or 0/1."""
    row_specs = (
        {"detector": lit(detector), **alert_metrics(col(flag).cast("boolean"))}
        for detector, flag in flag_cols.items()
    )
    return aggregate_report(weighted_df, keys, row_specs)


def confusion_category(flag: Column, is_implausible: Column) -> Column:
    """Return a row's confusion matrix category: ``tp``, ``fp``, ``fn`` or ``tn``."""
    alert_category = when(is_implausible, "tp").otherwise("fp")
    return when(is_set(flag), alert_category).when(is_implausible, "fn").otherwise("tn")


def class_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1, and their averages, from confusion counts.

    A metric with a zero denominator is 0. A class that appears in neither the labels nor the
    predictions is omitted from the report and the averages.
    """
    tn, fp, fn, tp = (col(category) for category in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    metric_names = ("precision", "recall", "f1")

    def build_class_spec(
        name: str, n_correct: Column, n_predicted: Column, support: Column
    ) -> dict:
        return {
            "line_name": lit(name),
            "precision": ratio_or_zero(n_correct, n_predicted),
            "recall": ratio_or_zero(n_correct, support),
            "f1": ratio_or_zero(2 * n_correct, n_predicted + support),
            "support": support,
            "_occurs": n_predicted + support > 0,
        }

    class_specs = [
        build_class_spec("plausible", tn, tn + fn, tn + fp),
        build_class_spec("implausible", tp, tp + fp, tp + fn),
    ]

    def build_average_spec(name: str, weights: list[Column]) -> dict:
        averages = {
            metric: ratio(
                sum(spec[metric] * w for spec, w in zip(class_specs, weights)),
                sum(weights),
            )
            for metric in metric_names
        }
        return {
            "line_name": lit(name),
            **averages,
            "support": total,
            "_occurs": total > 0,
        }

    row_specs = [
        *class_specs,
        build_average_spec(
            "macro avg", [spec["_occurs"].cast("int") for spec in class_specs]
        ),
        build_average_spec("weighted avg", [spec["support"] for spec in class_specs]),
    ]
    with_accuracy_df = counts_df.withColumn("accuracy", ratio(tp + tn, total))
    return (
        explode_rows(with_accuracy_df, [*keys, "accuracy"], row_specs)
        .filter("_occurs")
        .select(*keys, "line_name", *metric_names, "support", "accuracy")
    )


def set_sizes(
    df: DataFrame, keys: Sequence[str], flag_cols: Mapping[str, str]
) -> DataFrame:
    """Return the size of each flagged set and its percentage of the group's rows."""
    row_specs = (
        {
            "set_name": lit(name),
            "n_rows": count("*"),
            "n_flagged": count_if(flag),
            "flagged_pct": percent(count_if(flag), count("*")),
        }
        for name, flag in flag_cols.items()
    )
    return aggregate_report(df, keys, row_specs)


def set_quality(
    weighted_df: DataFrame, keys: Sequence[str], flag_cols: Mapping[str, str]
) -> DataFrame:
    """Compute each flagged set's precision (``implausible_pct``) and recall (``coverage_pct``)."""

    def build_row_spec(name: str, flag: Column) -> dict[str, Column]:
        n_flagged = sum_weight_where("n_verdicts", flag)
        tp = sum_weight_where("n_failed", flag)
        return {
            "set_name": lit(name),
            "n_labelled": sum_weight_where("n_verdicts"),
            "n_flagged": n_flagged,
            "n_implausible": tp,
            "n_plausible": sum_weight_where("n_passed", flag),
            "implausible_pct": percent(tp, n_flagged),
            "coverage_pct": percent(tp, sum_weight_where("n_failed")),
        }

    return aggregate_report(
        weighted_df,
        keys,
        (build_row_spec(name, col(flag)) for name, flag in flag_cols.items()),
    )


def flag_counts(
    df: DataFrame,
    keys: Sequence[str],
    raw_flags: Mapping[str, str],
    clean_flags: Mapping[str, str],
) -> DataFrame:
    """Count each detector's flagged rows and the percentage of flags removed by run cleaning."""

    def build_row_spec(detector: str, flag: Column) -> dict[str, Column]:
        n_flagged = count_if(flag)
        n_clean = count_if(clean_flags[detector])
        return {
            "detector": lit(detector),
            "n_true": n_flagged,
            "n_false": count_if(~flag),
            "n_null": count_if(flag.isNull()),
            "flagged_pct": percent(n_flagged, count(flag)),
            "n_clean": n_clean,
            "removed_pct": percent(n_flagged - n_clean, greatest(n_flagged, lit(1))),
        }

    return aggregate_report(
        df,
        keys,
        (build_row_spec(detector, col(flag)) for detector, flag in raw_flags.items()),
    )

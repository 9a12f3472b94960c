"""Exact model evaluation metrics, computed from counts without collecting predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.sql import assign
from wildgrid.operators.ranks import running_totals

CONFUSION_COLUMNS = ["true_present", "false_present", "false_absent", "true_absent"]


def compute_ranking_metrics(
    scored_df: DataFrame, keys: Sequence[str], labels: Sequence[str] = ("presences",)
) -> DataFrame:
    """Compute ``roc_auc``, ``average_precision`` and class counts for each group and ``label``.

    Each row has a ``score`` and a ``records`` weight, and each label column counts the presences
    among those records; all labels share one ranking. Ties count half in ROC AUC and form a single
    threshold in average precision. A metric is null if a class that it requires is empty.
    """
    weight_columns = ["records", *labels]
    counts_df = scored_df.groupBy(*keys, F.expr("-score AS best_first")).agg(
        *(F.sum(name).alias(name) for name in weight_columns)
    )

    def build_metrics_expr(positives: str) -> str:
        negatives = f"(records - {positives})"
        negatives_below = (
            f"records_total - records_through - {positives}_total + {positives}_through"
        )
        u_statistic = f"sum({positives} * ({negatives_below} + {negatives} / 2))"
        precision_sum = f"sum({positives} * ({positives}_through / records_through))"
        return f"""struct(
            '{positives}' AS label,
            sum({positives}) AS presences,
            sum({negatives}) AS absences,
            try_divide({u_statistic}, double(sum({positives})) * sum({negatives})) AS roc_auc,
            try_divide({precision_sum}, sum({positives})) AS average_precision)"""

    return (
        running_totals(counts_df, keys, ["best_first"], weight_columns)
        .groupBy(*keys)
        .agg(F.expr(f"array({', '.join(map(build_metrics_expr, labels))}) AS by_label"))
        .selectExpr(*keys, "inline_outer(by_label)")
    )


def confusion_counts(
    df: DataFrame, keys: Sequence[str], prediction: Column
) -> DataFrame:
    """Compute each group's ``CONFUSION_COLUMNS`` from its ``records`` and ``presences`` counts."""
    class_counts = F.col("presences"), F.expr("records - presences")
    agg_exprs = (
        F.sum(F.when(cond, count))
        for cond in (prediction, ~prediction)
        for count in class_counts
    )
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for expr, name in zip(agg_exprs, CONFUSION_COLUMNS))
    )


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro and weighted averages, and accuracy.

    Null counts are treated as 0, and division by zero yields 0.
    """

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    def build_class_row(label: str, other_label: str) -> str:
        tp = f"true_{label}"
        fp = f"false_{label}"
        fn = f"false_{other_label}"
        return f"""struct(
            '{label}' AS label,
            {safe_divide(tp, f"{tp} + {fp}")} AS precision_score,
            {safe_divide(tp, f"{tp} + {fn}")} AS recall_score,
            {safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")} AS f1_score,
            {tp} + {fn} AS support)"""

    def build_average_row(label: str, absent_weight: str, present_weight: str) -> str:
        scores = (
            safe_divide(
                f"absent.{score} * {absent_weight} + present.{score} * {present_weight}",
                f"{absent_weight} + {present_weight}",
            )
            + f" AS {score}"
            for score in ("precision_score", "recall_score", "f1_score")
        )
        return f"struct('{label}' AS label, {', '.join(scores)}, total AS support)"

    class_metrics_df = assign(
        confusion_df.fillna(0, CONFUSION_COLUMNS),
        absent=build_class_row("absent", "present"),
        present=build_class_row("present", "absent"),
        total=" + ".join(CONFUSION_COLUMNS),
    )
    macro_avg = build_average_row("macro avg", "1", "1")
    weighted_avg = build_average_row(
        "weighted avg", "absent.support", "present.support"
    )
    return class_metrics_df.selectExpr(
        *(name for name in confusion_df.columns if name not in CONFUSION_COLUMNS),
        f"inline(array(absent, present, {macro_avg}, {weighted_avg}))",
        f"{safe_divide('true_present + true_absent', 'total')} AS accuracy",
    )


def compute_regression_metrics(
    df: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Return one row with ``row_count``, ``r2`` and ``rmse``; undefined metrics are null."""
    residual = F.col(label_column) - F.col(prediction_column)
    mse = F.avg(residual * residual)
    has_variance = F.min(label_column) < F.max(label_column)
    return df.agg(
        F.count("*").alias("row_count"),
        F.when(has_variance, 1 - mse / F.var_pop(label_column)).alias("r2"),
        F.sqrt(mse).alias("rmse"),
    )

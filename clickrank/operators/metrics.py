"""Log loss, AUROC and ranking metrics for scored rows with a binary ``label``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    expr,
    floor,
    lit,
    log2,
    percentile_approx,
    posexplode_outer,
    reverse,
    size,
    transform,
    try_divide,
    when,
)

from clickrank.functions.arrays import total
from clickrank.functions.scores import (
    quantize_score,
    is_binary,
    is_finite,
    logistic_loss,
)

# Score buckets per power of two. Each bucket covers about 2**15 single-precision values.
_BUCKETS_PER_OCTAVE = 2**8
_FINE_BUCKETS_PER_OCTAVE = 2**30
# Exceeds the number of powers of two between the smallest positive double and 1.
_OCTAVES_BELOW_ONE = 1100


def is_valid_prediction(logit: Column, label: Column) -> Column:
    """Return whether a prediction has a finite logit and a label of 0 or 1."""
    return coalesce(is_finite(logit) & is_binary(label), lit(False))


def log_loss(
    predictions: DataFrame, logit: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's mean ``log_loss``, counting valid ``samples`` and ``skipped`` rows."""
    is_valid = is_valid_prediction(logit, col("label"))
    return predictions.groupBy(*group_cols).agg(
        count_if(is_valid).alias("samples"),
        count_if(~is_valid).alias("skipped"),
        avg(when(is_valid, logistic_loss(logit, col("label")))).alias("log_loss"),
    )


def auroc(
    scored: DataFrame,
    score: Column,
    group_cols: Sequence[str] = (),
    **extra_sums: Column,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auroc`` per group; ties count as 0.5.

    To avoid sorting a whole group in one task, rows are first aggregated by score. Concordant
    pairs are then counted within narrow score buckets, and finally across a group's buckets.
    ``extra_sums`` are additional columns to sum in the same pass.
    """
    label = col("label")
    class_counts = scored.groupBy(*group_cols, score.alias("level")).agg(
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
        *(F.sum(value).alias(name) for name, value in extra_sums.items()),
    )
    resolutions = [_BUCKETS_PER_OCTAVE]
    if dict(class_counts.dtypes)["level"] == "double":
        resolutions.insert(0, _FINE_BUCKETS_PER_OCTAVE)
    return _count_concordant_pairs(class_counts, group_cols, resolutions)


def sketched_auroc(
    scored: DataFrame, score: Column, group_cols: Sequence[str], max_error: float
) -> DataFrame:
    """Approximate :func:`auroc` within ``max_error``, shuffling only two sketches per group.

    Each class is summarised by ``num_quantiles`` evenly spaced quantiles. This changes its CDF by
    at most ``1 / (2 * num_quantiles) + 1 / accuracy``, and the AUROC by at most twice that.
    """
    if not 0 < max_error < 1:
        raise ValueError(f"max_error must lie between 0 and 1, got {max_error}")
    num_quantiles = int(1.25 / max_error) + 1
    accuracy = int(10 / max_error) + 1
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    label = col("label")
    sketches = scored.groupBy(*group_cols).agg(
        count_if(label == 1).alias("all_positives"),
        count_if(label == 0).alias("all_negatives"),
        concat(
            *(
                percentile_approx(when(label == y, score), probabilities, accuracy)
                for y in (1, 0)
            )
        ).alias("quantiles"),
    )
    sketch_keys = [*group_cols, "all_positives", "all_negatives"]
    class_counts = (
        sketches.select(
            *sketch_keys, posexplode_outer("quantiles").alias("point", "level")
        )
        .groupBy(*sketch_keys, "level")
        .agg(
            count_if(col("point") < num_quantiles).alias("positives"),
            count_if(col("point") >= num_quantiles).alias("negatives"),
        )
    )
    return _count_concordant_pairs(class_counts, sketch_keys, bands=[]).select(
        *group_cols,
        col("all_positives").alias("positives"),
        col("all_negatives").alias("negatives"),
        "auroc",
    )


def compute_classification_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``samples``, ``positives``, ``unscored``, ``log_loss`` and ``auroc`` in one pass."""
    score = col("score")
    masked = scored.withColumn("label", when(score.isNotNull(), col("label")))
    totals = auroc(
        masked,
        quantize_score(score).try_cast("long"),
        group_cols,
        loss=logistic_loss(score, col("label")),
        unscored=score.isNull().cast("long"),
    )
    num_samples = col("positives") + col("negatives")
    return totals.select(
        *group_cols,
        num_samples.alias("samples"),
        "positives",
        "unscored",
        try_divide("loss", num_samples).alias("log_loss"),
        "auroc",
    )


def compute_ranking_metrics(
    lines: DataFrame, group_cols: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Compute mean AUC, MRR and nDCG over log lines with both positive and negative labels.

    ``ranking`` holds a line's articles, best first, each with its ``label`` and a ``standing``
    sort key that is equal for ties. Metrics are computed within each row, so only each task's
    partial aggregates are shuffled.
    """
    ranks = transform("ranking.label", lambda label, i: label * (i + 1))
    click_ranks = lines.select(
        *group_cols, "ranking.standing", array_remove(ranks, 0).alias("hits")
    )
    num_items = size("standing")
    num_positives = size("hits")

    def sum_over_hits(term: Callable[[Column, Column], Column]) -> Column:
        """Sum ``term(rank, ideal_rank)`` over the clicked articles."""
        return total(transform("hits", lambda rank, i: term(rank, i + 1)), "double")

    def count_discordant_pairs(rank: Column, ideal_rank: Column) -> Column:
        sort_key = element_at("standing", rank)
        pos_from_end = array_position(reverse("standing"), sort_key)
        return (
            array_position("standing", sort_key) + num_items + 1 - pos_from_end
        ) / 2 - ideal_rank

    def ndcg(cutoff: int) -> Column:
        def gain(rank: Column) -> Column:
            return when(rank <= cutoff, 1 / log2(rank + 1)).otherwise(0.0)

        return sum_over_hits(lambda rank, _: gain(rank)) / sum_over_hits(
            lambda _, ideal_rank: gain(ideal_rank)
        )

    metrics = {
        "mean_auc": 1
        - sum_over_hits(count_discordant_pairs)
        / num_positives
        / (num_items - num_positives),
        "mrr": sum_over_hits(lambda rank, _: 1 / rank) / num_positives,
        **{f"ndcg_{cutoff}": ndcg(cutoff) for cutoff in cutoffs},
    }
    has_both_classes = num_positives.between(1, num_items - 1)
    return click_ranks.groupBy(*group_cols).agg(
        count_if(has_both_classes).alias("log_lines"),
        *(
            avg(when(has_both_classes, value)).alias(name)
            for name, value in metrics.items()
        ),
    )


def _count_concordant_pairs(
    class_counts: DataFrame, group_cols: Sequence[str], bands: Sequence[int]
) -> DataFrame:
    """Compute ``auroc`` by counting concordant pairs over progressively coarser score buckets.

    ``class_counts`` holds the counts per score ``level``. ``bands`` gives the buckets per octave
    for each round before the final one, which covers the whole group.
    """
    positives = col("positives").cast("double")
    negatives = col("negatives")
    sum_cols = [
        name for name in class_counts.columns if name not in (*group_cols, "level")
    ]
    partials = class_counts.withColumn("wins", positives * negatives / 2)
    for buckets_per_octave in [*bands, None]:
        partials = partials.withColumn(
            "band", _score_bucket(col("level"), buckets_per_octave)
        )
        cumulative_window = (
            Window.partitionBy(*group_cols, "band")
            .orderBy("level")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        negatives_below = F.sum(negatives).over(cumulative_window) - negatives
        partials = (
            partials.withColumn("wins", col("wins") + positives * negatives_below)
            .groupBy(*group_cols, *(["band"] if buckets_per_octave else []))
            .agg(
                F.min("level").alias("level"),
                *(
                    coalesce(F.sum(name), lit(0)).alias(name)
                    for name in [*sum_cols, "wins"]
                ),
            )
        )
    return partials.select(
        *group_cols, *sum_cols, try_divide("wins", positives * negatives).alias("auroc")
    )


def _score_bucket(score: Column, buckets_per_octave: int | None) -> Column:
    """Return a log-scale bucket id, non-decreasing in ``score``, or 0 if bucketing is disabled."""
    if buckets_per_octave is None:
        return lit(0)
    magnitude = floor((log2(F.abs(score)) + _OCTAVES_BELOW_ONE) * buckets_per_octave)
    return when(score > 0, magnitude).when(score < 0, -magnitude).otherwise(0)

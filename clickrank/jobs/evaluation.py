"""Jobs that compute metrics from logged predictions and evaluate models on a labelled split."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stack, when

from clickrank.models import registry
from clickrank.models.attention import AttentionModel
from clickrank.operators import metrics, quantization
from clickrank.operators.calibration import fit_calibration
from clickrank.operators.catalogue import get_latest_articles
from clickrank.operators.impressions import ImpressionFilter, explode_impressions
from clickrank.operators.scoring import (
    Scorer,
    sort_by_score,
    score_lines,
    score_impressions,
)
from clickrank.plans.frames import OnceCache, create_local_df, run_concurrently, union
from clickrank.plans.lineage import resolve_output_dir, checkpoint_table
from clickrank.plans.lookup import Lookup, sample_for_skew
from clickrank.sources.dataset import Dataset
from clickrank.training.tracking import Tracker

_EPOCH_KEY = ("run_id", "phase", "epoch")
_SHORT_HISTORY_LENGTH = 10
_EMPTY_METRICS = {
    "samples": 0,
    "positives": 0,
    "unscored": 0,
    "log_loss": None,
    "auroc": None,
}


def batch_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log loss and the number of skipped rows for each logged batch."""
    outputs_df = Dataset(spark, data_dir).table("batch_outputs")
    return metrics.log_loss(
        outputs_df, col("logit"), [*_EPOCH_KEY, "worker", "batch_no"]
    )


def epoch_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epoch's log loss over all samples, and the mean of worker 0's batch losses."""
    batch_losses_df = batch_log_loss(spark, data_dir).filter(col("samples") > 0)
    return batch_losses_df.groupBy(*_EPOCH_KEY).agg(
        F.sum("samples").alias("samples"),
        count("*").alias("batches"),
        (F.sum(col("log_loss") * col("samples")) / F.sum("samples")).alias("log_loss"),
        avg(when(col("worker") == 0, col("log_loss"))).alias("reported_loss"),
    )


def exact_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUROC of each run, phase and epoch, pooled over workers and batches."""
    return metrics.auroc(_read_valid_outputs(spark, data_dir), col("logit"), _EPOCH_KEY)


def approx_auroc(
    spark: SparkSession, data_dir: str, max_error: float = 0.005
) -> DataFrame:
    """Estimate the AUROC of each run, phase and epoch from sketches, within ``max_error``."""
    outputs_df = _read_valid_outputs(spark, data_dir)
    return metrics.sketched_auroc(outputs_df, col("logit"), _EPOCH_KEY, max_error)


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
    version: int | None = None,
    split: str = "dev",
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute and record the log loss and pooled AUROC of all saved models, or a selected one."""
    dataset = Dataset(spark, data_dir)
    source = registry.open_model_source(dataset, registry_dir)
    model_keys = {
        f"model_{i}": key for i, key in enumerate(source.matching(model, version))
    }
    scorers = _load_scorers(
        dataset, split, {n: partial(source.load, *key) for n, key in model_keys.items()}
    )
    scored_df = _score_samples(dataset, split, scorers).unpivot(
        "label", list(model_keys), "model", "score"
    )
    metrics_by_model = {
        row.model: row.asDict()
        for row in metrics.compute_classification_metrics(
            scored_df, ["model"]
        ).collect()
    }
    tracker = Tracker(spark, resolve_output_dir(spark, output_dir, "evaluation"))

    def log_metrics(score_col: str) -> tuple:
        (name, model_version), model_metrics = model_keys[
            score_col
        ], metrics_by_model.get(score_col, _EMPTY_METRICS)
        with tracker.start(
            "evaluate", {"model": name, "version": model_version, "split": split}
        ) as run:
            run.log("val_loss", 0, model_metrics["log_loss"])
            run.log("val_auc", 0, model_metrics["auroc"])
        return (
            name,
            model_version,
            *(model_metrics[metric] for metric in _EMPTY_METRICS),
        )

    return create_local_df(
        spark,
        run_concurrently(
            spark, *(partial(log_metrics, score_col) for score_col in model_keys)
        ),
        "model_name string, model_version int, samples bigint, positives bigint, "
        "unscored bigint, log_loss double, auroc double",
    )


def evaluate_by_segment(
    spark: SparkSession,
    data_dir: str,
    split: str = "dev",
    version: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute the attention model's log loss and AUROC by category and by history length."""
    dataset = Dataset(spark, data_dir)
    model = registry.load(dataset, AttentionModel.kind, version, registry_dir)
    categories_df = get_latest_articles(dataset.news(split), "category").select(
        "id", "category"
    )
    scored_df, category_lookup = run_concurrently(
        spark,
        lambda: _score_samples(
            dataset, split, {"score": model.scorer(dataset.news(split))}
        ),
        lambda: Lookup(categories_df.withColumnRenamed("id", "item_id"), ["item_id"]),
    )
    hist_len = col("hist_len")
    max_hist_len = model.shape.hist_slots
    history_bucket = (
        when(hist_len.isin(0, max_hist_len), hist_len.cast("string"))
        .when(
            hist_len < _SHORT_HISTORY_LENGTH,
            f"1-{min(_SHORT_HISTORY_LENGTH, max_hist_len) - 1}",
        )
        .otherwise(f"{_SHORT_HISTORY_LENGTH}-{max_hist_len - 1}")
    )
    category = coalesce("category", lit("(none)"))
    segments = stack(lit(2), lit("category"), category, lit("history"), history_bucket)
    df = category_lookup.join(
        scored_df,
        "inner",
        probe=explode_impressions(sample_for_skew(dataset.behaviors(split))),
    )
    df = df.select(segments.alias("dimension", "segment"), "label", "score")
    return metrics.compute_classification_metrics(df, ["dimension", "segment"]).drop(
        "unscored"
    )


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    split: str = "dev",
    cutoffs: Sequence[int] = (5, 10),
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute ranking metrics over impression lists for each version of the attention model."""
    dataset = Dataset(spark, data_dir)
    source = registry.open_model_source(dataset, registry_dir)
    versions = {
        f"version_{version}": version
        for _, version in source.matching(AttentionModel.kind)
    }
    load_model = partial(source.load, AttentionModel.kind)
    scorers = _load_scorers(
        dataset, split, {name: partial(load_model, v) for name, v in versions.items()}
    )
    scored_df = score_lines(dataset.behaviors(split), scorers)
    ranking = F.filter(
        sort_by_score(ImpressionFilter.BINARY),
        lambda article: article["score"].isNotNull(),
    )
    unpivoted_df = scored_df.unpivot("impressions", list(versions), "model", "score")
    metrics_df = metrics.compute_ranking_metrics(
        unpivoted_df.withColumn("ranking", ranking), ["model"], cutoffs
    )
    versions_df = create_local_df(
        spark, versions.items(), "model string, model_version int"
    )
    return (
        versions_df.join(metrics_df, "model", "left")
        .fillna({"log_lines": 0})
        .drop("model")
    )


def quantized_score_drift(
    spark: SparkSession,
    data_dir: str,
    split: str = "dev",
    version: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Measure the effect of 8-bit weight quantization on the attention model's scores and AUROC."""
    dataset = Dataset(spark, data_dir)
    full_model = registry.load(dataset, AttentionModel.kind, version, registry_dir)

    def build_quantized_model() -> AttentionModel:
        scales = Lookup(
            quantization.fit_scales(full_model.weights, "tensor"),
            ["tensor"],
            pinned=True,
        )
        quantized_df = quantization.quantize(full_model.weights, scales)
        dequantized_df = quantized_df.select(
            "tensor", "row_no", quantization.dequantize().alias("vec")
        )
        return replace(full_model, weights=checkpoint_table(dequantized_df))

    scorers = _load_scorers(
        dataset, split, {"full": lambda: full_model, "quantized": build_quantized_model}
    )
    scored_df = checkpoint_table(
        _score_samples(dataset, split, scorers).select("label", *scorers).dropna()
    )

    abs_diff = F.abs(col("full") - col("quantized"))
    drift_df = scored_df.agg(
        count("*").alias("samples"),
        avg(abs_diff).alias("mean_abs_diff"),
        F.max(abs_diff).alias("max_abs_diff"),
    )
    auroc_df = metrics.compute_classification_metrics(
        scored_df.unpivot("label", list(scorers), "weights", "score"), ["weights"]
    )
    auroc_cols = {
        f"auroc_{name}": when(col("weights") == name, col("auroc")) for name in scorers
    }
    metrics_df = union([drift_df, auroc_df.withColumns(auroc_cols).select(*auroc_cols)])
    return metrics_df.agg(*(F.max(name).alias(name) for name in metrics_df.columns))


def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: str = "dev",
    registry_dir: str | None = None,
) -> DataFrame:
    """Fit a slope and intercept that map cosine scores to logits for each attention model version.

    Each calibration is saved with its model version, in ``output_dir`` if given and otherwise in
    the registry.
    """
    dataset = Dataset(spark, data_dir)
    source = registry.open_model_source(dataset, registry_dir)
    root = resolve_output_dir(spark, output_dir or registry_dir, "calibration")
    model_keys = {
        f"model_{i}": key for i, key in enumerate(source.matching(AttentionModel.kind))
    }
    scorers = _load_scorers(
        dataset, split, {n: partial(source.load, *key) for n, key in model_keys.items()}
    )
    scored_df = (
        checkpoint_table(
            _score_samples(dataset, split, scorers).select("label", *model_keys)
        )
        if model_keys
        else None
    )

    def calibrate(score_col: str) -> tuple:
        name, version = model_keys[score_col]
        calibration = fit_calibration(
            scored_df.select(col(score_col).alias("score"), "label").dropna()
        )
        registry.ModelRegistry(spark, root).attach(
            name, version, "calibration", calibration._asdict()
        )
        return (version, *calibration)

    return create_local_df(
        spark,
        run_concurrently(
            spark, *(partial(calibrate, score_col) for score_col in model_keys)
        ),
        "model_version int, samples bigint, slope double, intercept double, "
        "loss_before double, loss_after double",
    )


def _read_valid_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs_df = Dataset(spark, data_dir).table("batch_outputs")
    return outputs_df.filter(metrics.is_valid_prediction(col("logit"), col("label")))


def _load_scorers(
    dataset: Dataset, split: str, loaders: Mapping[str, Callable[[], registry.Model]]
) -> dict[str, Scorer]:
    """Load the models and build their scorers for a split concurrently."""
    shared_cache = OnceCache()

    def build_scorer(name: str) -> Scorer:
        return loaders[name]().scorer(dataset.news(split), shared_cache)

    return dict(
        zip(
            loaders,
            run_concurrently(
                dataset.spark, *(partial(build_scorer, name) for name in loaders)
            ),
        )
    )


def _score_samples(
    dataset: Dataset, split: str, scorers: Mapping[str, Scorer]
) -> DataFrame:
    """Score the split's impressions labelled 0 or 1, adding one score column per scorer."""
    return score_impressions(
        dataset.behaviors(split), scorers, shown=ImpressionFilter.BINARY
    )

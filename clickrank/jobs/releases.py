"""Jobs that register models in full precision or as int8-quantized releases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from clickrank.functions.scores import is_finite
from clickrank.models import registry
from clickrank.models.attention import WORD_TENSOR, AttentionModel
from clickrank.plans.frames import run_concurrently, union
from clickrank.plans.lineage import resolve_output_dir
from clickrank.shape import PAD_ID
from clickrank.sources.dataset import Dataset


def register_models(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Register the models in ``data_dir`` that are not yet in the registry.

    Returns the weights of every model in ``data_dir``, reloaded from the registry.
    """
    source = registry.ModelTables(Dataset(spark, data_dir))
    target = registry.ModelRegistry(
        spark, resolve_output_dir(spark, registry_dir, "models")
    )
    registered = target.listing()

    def register(name: str, version: int) -> DataFrame:
        if (name, version) not in registered:
            target.save(source.load(name, version), name, version)
        key_cols = (lit(name).alias("model_name"), lit(version).alias("model_version"))
        return _get_keyed_weight_rows(target.load(name, version)).select(*key_cols, "*")

    return union(
        run_concurrently(spark, *(partial(register, *key) for key in source.matching()))
    )


def release_quantized_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = AttentionModel.kind,
    version: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Quantize, validate and register an attention model as ``<model>-int8``; return its codes."""
    source = registry.open_model_source(Dataset(spark, data_dir), registry_dir)
    source_model, version = source.resolve(model, version)
    if not isinstance(source_model, AttentionModel):
        raise ValueError(
            f"only attention models can be released in 8 bits, not {model!r}"
        )
    root = resolve_output_dir(spark, output_dir or registry_dir, "models")
    target = registry.ModelRegistry(spark, root)
    release_name = f"{model}-int8"
    if version not in target.versions(release_name):
        target.save_quantized(source_model, release_name, version, _validate_scores)
    return target.codes(release_name, version).select(
        "tensor", "row_no", "scale", "codes"
    )


def _get_keyed_weight_rows(model: registry.Model) -> DataFrame:
    weights_df = model.parameters()
    if isinstance(model, AttentionModel):
        tokens_df = model.vocabulary.select(
            lit(WORD_TENSOR), col("token_id").cast("string"), "token"
        )
        weights_df = weights_df.join(
            tokens_df.toDF("tensor", "row_key", "token"), ["tensor", "row_key"], "left"
        )
    else:
        weights_df = weights_df.withColumn("token", lit(None).cast("string"))
    return weights_df.select("tensor", "row_key", "token", "vec")


def _validate_scores(model: AttentionModel) -> None:
    """Raise unless every vocabulary token, scored as a one-token title, gets one finite score."""
    title_tokens = array("token_id", lit(PAD_ID)).cast("array<bigint>")
    requests_df = model.vocabulary.select(
        title_tokens.alias("candidate_tokens"),
        array(title_tokens).alias("history_tokens"),
    )
    finite_df = model.score_requests(requests_df).filter(is_finite(col("score")))
    num_finite, num_inputs = run_concurrently(
        requests_df.sparkSession, finite_df.count, requests_df.count
    )
    if num_finite != num_inputs:
        raise ArithmeticError(
            f"the release gives {num_finite} finite scores for {num_inputs} inputs"
        )

"""Jobs that report on logged training runs and plan hyperparameter studies."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators import parzen, runs, trials
from clickrank.sources.dataset import Dataset


def summarize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum, maximum and latest value of each metric for each run."""
    return runs.summarize_runs(Dataset(spark, data_dir).table("run_metrics"))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's metrics by epoch, with the running maximum of the validation AUROC."""
    return runs.learning_curves(Dataset(spark, data_dir).table("run_metrics"))


def trial_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded trial's outcome and its objective value from the metric log."""
    return _read_trial_outcomes(spark, data_dir).select(
        "trial_id", "study", "trial_no", "outcome", "val_auc"
    )


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters for each recorded study."""
    return trials.best_trials(_read_trial_outcomes(spark, data_dir))


def plan_next_trials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 40,
    seed: int = 42,
) -> DataFrame:
    """Randomly sample each study's next trials, flagging invalid model shapes before training.

    They are written to ``planned_trials``. The recorded ``trials`` table is copied to the output
    directory if it is not already there.
    """
    trials_df = Dataset(spark, data_dir).table("trials")
    output = Dataset.for_output(spark, output_dir, "studies")
    if not output.has("trials"):
        output.write("trials", trials_df)
    planned_df = trials.draw_trials(
        trials.next_slots(trials_df, count), trials.SearchSpace(), seed
    )
    return output.write("planned_trials", planned_df)


def parameter_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hyperparameter densities of each study's best trials and remaining trials."""
    return parzen.densities(_read_trial_outcomes(spark, data_dir), trials.SearchSpace())


def suggest_next_trials(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    seed: int = 42,
    candidates: int = parzen.CANDIDATES,
) -> DataFrame:
    """Suggest each study's next trials near its best ones, using a Parzen estimator.

    Studies with too few trials fall back to random search.
    """
    slots_df = trials.next_slots(Dataset(spark, data_dir).table("trials"), count)
    outcomes_df = _read_trial_outcomes(spark, data_dir)
    return parzen.suggest_trials(
        slots_df, outcomes_df, trials.SearchSpace(), seed, candidates
    )


def _read_trial_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return trials.with_outcomes(dataset.table("trials"), dataset.table("run_metrics"))

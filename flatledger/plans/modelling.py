"""Price model jobs: dataset creation, tuning, training, validation and scoring of new listings."""

import uuid
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from flatledger import schemas
from flatledger.ml import evaluation, features
from flatledger.ml.boosting import Settings
from flatledger.ml.model import PriceModel
from flatledger.operators.keyed import filter_by_dates
from flatledger.operators.quality import QualityError
from flatledger.plans.lake import Lake
from flatledger.runtime import run_in_parallel, materialize
from flatledger.sources.files import FileSystemClient, Journal

_TUNED_SETTINGS_PATH = "ml/settings"


@dataclass(frozen=True)
class TrainingReport:
    """A model's test set metrics and quality gate result. `rows_trained` counts the whole dataset."""

    mae: int | None
    mape: float | None
    rows_trained: int
    passed: bool


def write_dataset(lake: Lake, history: DataFrame, run_date: date) -> DataFrame:
    """Overwrite the training dataset for `run_date` and read it back. Datasets for other dates are unaffected."""
    features.training_set(history).write.mode("overwrite").parquet(
        lake.dataset_path(run_date)
    )
    return read_dataset(lake.spark, lake.dataset_path(run_date))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DATASET).parquet(path)


def write_split(lake: Lake, dataset: DataFrame) -> DataFrame:
    """Write the dataset as 'train' and 'test' partitions and return both."""
    lake.split_dataset.replace(features.with_split(dataset))
    return lake.split_dataset.read()


def train_model(
    spark: SparkSession,
    dataset_path: str,
    model_path: str,
    settings: Settings | None = None,
) -> tuple[PriceModel | None, TrainingReport]:
    """Fit on the training split, evaluate on the test split, and save the model with its metrics.

    A model that fails the quality gate is still saved for debugging, but is not marked ready.
    The returned model is None if the training split is empty.
    """
    settings = settings or Settings()
    dataset = read_dataset(spark, dataset_path)
    model = PriceModel.fit(dataset.where(features.IS_TRAINING), settings)
    attempt_id, mae, mape, passed = None, None, None, False
    if model is not None:
        attempt_id = f"attempt-{uuid.uuid4().hex}"
        metrics = model.predict(dataset.where(f"NOT {features.IS_TRAINING}")).select(
            F.round(evaluation.mae()).try_cast("bigint").alias("mae"),
            F.round(evaluation.mape(), 2).alias("mape"),
        )
        gate_result = metrics.withColumn("passed", expr(evaluation.PASSES_GATE))
        (mae, mape, passed), _ = run_in_parallel(
            spark, gate_result.first, lambda: model.save(f"{model_path}/{attempt_id}")
        )
    report = TrainingReport(mae, mape, dataset.count(), passed)
    record = {
        "attempt": attempt_id,
        "ready": passed,
        "metrics": asdict(report),
        "settings": asdict(settings),
    }
    _open_training_log(spark, model_path).append(record | _summarize_training(model))
    return model, report


def find_best_round(
    dataset: DataFrame, model_path: str, settings: Settings | None = None
) -> DataFrame:
    """Return the validation error per boosting round and save the model from the best round.

    The model has not been evaluated on the test split, so it is not marked ready.
    """
    settings = settings or Settings()
    attempt_id = None
    train_df = materialize(dataset.where(features.IS_TRAINING))
    if (
        model := PriceModel.fit(train_df, settings, features.IS_VALIDATION)
    ) is not None:
        attempt_id = f"attempt-{uuid.uuid4().hex}"
        model.save(f"{model_path}/{attempt_id}")
    record = {
        "attempt": attempt_id,
        "ready": False,
        "metrics": None,
        "settings": asdict(settings),
    }
    _open_training_log(dataset.sparkSession, model_path).append(
        record | _summarize_training(model)
    )
    return evaluation.learning_curve(train_df, model)


def load_model(
    spark: SparkSession, model_path: str, only_if_ready: bool = True
) -> PriceModel | None:
    """Load the model from the latest training run at `model_path`, or return None if that run had no training data."""
    record = _open_training_log(spark, model_path).read()
    if not record:
        raise FileNotFoundError(f"no model has been trained into {model_path}")
    if only_if_ready and not record["ready"]:
        raise QualityError(
            f"the model in {model_path} failed its gate: {record['metrics']}"
        )
    return (
        PriceModel.load(spark, f"{model_path}/{record['attempt']}")
        if record["attempt"]
        else None
    )


def score_snapshot(
    lake: Lake,
    model_path: str,
    day: date,
    silver: DataFrame | None = None,
    only_if_ready: bool = True,
) -> DataFrame:
    """Score the day's flats with a saved model, overwrite the day's valuations and return them.

    The snapshot is read from the lake's silver layer unless `silver` is given. Flats with missing
    features are kept, with `scored` set to false.
    """
    snapshot = (
        lake.silver.read([day]) if silver is None else filter_by_dates(silver, [day])
    )
    flats = features.with_features(
        snapshot.selectExpr(
            "*", "area AS exact_area", f"{features.HAS_FEATURES} AS scored"
        )
    )
    if (model := load_model(lake.spark, model_path, only_if_ready)) is None:
        predictions = flats.withColumns({"scored": lit(False), "predicted": lit(0.0)})
    else:
        predictions = model.predict(flats)
    valuation_columns = {
        "predicted_price_per_meter": expr("IF(scored, predicted, NULL)"),
        "predicted_price": expr("IF(scored, predicted * area, NULL)"),
        "area": col("exact_area"),
    }
    lake.valuations.replace(predictions.withColumns(valuation_columns), [day])
    return lake.valuations.read([day])


def tune_model(
    lake: Lake, dataset: DataFrame, depths: tuple[int, ...] = (4, 6, 8)
) -> DataFrame:
    """Choose the tree depth by cross-validation, save it for later training runs and return all trials."""
    settings = load_tuned_settings(lake)
    trials = evaluation.cross_validate(dataset, depths, settings)
    if (best_trial := trials.where("chosen").first()) is not None:
        lake.journal(_TUNED_SETTINGS_PATH).append(
            asdict(replace(settings, max_depth=best_trial.max_depth))
        )
    return trials


def load_tuned_settings(lake: Lake) -> Settings:
    """Load the most recently tuned settings, falling back to the defaults."""
    return Settings(**lake.journal(_TUNED_SETTINGS_PATH).read())


def _summarize_training(model: PriceModel | None) -> dict:
    if model is None:
        return {}
    fit_history = model.course
    return {
        "rounds": len(fit_history.errors),
        "best_round": fit_history.best_round,
        "stop_reason": fit_history.stop_reason,
    }


def _open_training_log(spark: SparkSession, model_path: str) -> Journal:
    return Journal(FileSystemClient(spark, model_path), f"{model_path}/_trainings")

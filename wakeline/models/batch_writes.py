"""Predict the latency and failure risk of a batch write from features known before it starts.

Both models are linear in features of batch size, hour of day and a learned per-worker effect. Batches with the same
size, hour and worker are pre-aggregated into one weighted row, so training cost does not grow with the log.
"""

import math
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.models.reports import add_report
from wakeline.operators import logs
from wakeline.plans.evaluation import frees_scratch, materialize
from wakeline.plans.joins import lookup_join
from wakeline.plans.ordered import OrderedGroups, running_sum
from wakeline.sinks.versioned import store

# Pseudo-counts that shrink worker effects towards zero: average batches for latency, expected failures for risk.
_PRIOR_BATCHES, _PRIOR_FAILURES = 5, 2
# Floating-point sums across partitions vary slightly between runs; round predictions well above that noise.
_DECIMALS = 9
# Failures are rare, so hour and worker effects need stronger regularization than in the latency model.
_FIT_PARAMS = {
    "gaussian": {"regParam": 0.0001},
    "binomial": {"regParam": 0.005, "tol": 0.001},
}


@dataclass(frozen=True)
class WriteModel:
    """A fitted regression and a lookup table of `worker_effect` by `worker_id`. Unseen workers get a zero effect."""

    regression: Model
    workers: DataFrame

    def predict(self, batches: DataFrame) -> DataFrame:
        return self.regression.transform(_with_features(batches, self.workers))

    def save(self, output_dir: str) -> dict[str, str]:
        """Save the regression and worker effects to a new directory and return their paths."""
        model_dir = f"{output_dir}/model-{uuid.uuid4().hex}"
        self.regression.save(f"{model_dir}/regression")
        self.workers.write.parquet(f"{model_dir}/workers")
        return {
            "model": f"{model_dir}/regression",
            "worker_effects": f"{model_dir}/workers",
        }


def _with_features(df: DataFrame, worker_effects: DataFrame) -> DataFrame:
    """Add a `features` vector built from the `records`, `hour` and `worker_id` columns.

    Row-wise and bulk writes get separate terms for log batch size.
    """
    log_size = F.log("records")
    is_bulk = (F.col("records") >= logs.BULK_THRESHOLD).cast("double")
    size_features = F.array(
        (1 - is_bulk) * log_size,
        (1 - is_bulk) * log_size * log_size,
        is_bulk,
        is_bulk * log_size,
    )
    features = F.concat(
        size_features,
        _one_hot(F.col("hour"), 24),
        F.array(F.coalesce("worker_effect", F.lit(0.0))),
    )
    return lookup_join(df, worker_effects, "worker_id").withColumn(
        "features", array_to_vector(features)
    )


def _estimate_worker_effects(aggregated: DataFrame, family: str) -> DataFrame:
    """Estimate each worker's deviation from the mean label of similarly sized batches, on the model's scale."""
    total_weight = F.sum("weight")
    label_sum = F.sum(F.col("label") * F.col("weight"))
    bucketed = aggregated.withColumn("size_class", F.length(F.bin("records")))
    bucket_means = bucketed.groupBy("size_class").agg(
        (label_sum / total_weight).alias("usual")
    )
    expected_sum = F.sum(F.col("usual") * F.col("weight"))
    if family == "binomial":
        effect = F.log((label_sum + _PRIOR_FAILURES) / (expected_sum + _PRIOR_FAILURES))
    else:
        effect = (label_sum - expected_sum) / (total_weight + _PRIOR_BATCHES)
    return (
        bucketed.join(bucket_means, "size_class")
        .groupBy("worker_id")
        .agg(F.round(effect, _DECIMALS).alias("worker_effect"))
    )


def _one_hot(index: Column, length: int) -> Column:
    return F.array_insert(F.array_repeat(F.lit(0.0), length - 1), index + 1, F.lit(1.0))


def _train_test_split(
    batches: DataFrame, records: DataFrame, train_before: datetime
) -> tuple[DataFrame, DataFrame]:
    """Add size and hour to the batches that have records, and split them into train and test at `train_before`."""
    sized_batches = (
        logs.deduplicate_batches(
            batches, "worker_id", "started_at", "latency_us", "error_code"
        )
        .join(logs.compute_batch_sizes(records), "batch_id")
        .withColumn("hour", F.hour("started_at"))
    )
    sized_batches = materialize(sized_batches, "sized-batches")
    is_train = F.col("started_at") < clock.literal(train_before)
    return sized_batches.filter(is_train), sized_batches.filter(~is_train)


def _fit(
    train_df: DataFrame, label: Column, family: str, *prior_labels: float
) -> WriteModel:
    """Fit a GLM to the mean `label`. A low-weight row per prior label allows fitting even on an empty log."""
    aggregated = train_df.groupBy("records", "hour", "worker_id").agg(
        F.avg(label).alias("label"), F.count("*").alias("weight")
    )
    aggregated = materialize(aggregated, "training-cells")
    worker_effects = materialize(
        _estimate_worker_effects(aggregated, family), "worker-effects"
    )
    prior = (
        train_df.sparkSession.range(1, numPartitions=1)
        .selectExpr(
            "1L AS records",
            "0 AS hour",
            "bigint(NULL) AS worker_id",
            "0.001D AS weight",
        )
        .withColumn("label", F.explode(F.lit(list(prior_labels))))
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", **_FIT_PARAMS[family]
    )
    return WriteModel(
        estimator.fit(_with_features(aggregated.unionByName(prior), worker_effects)),
        worker_effects,
    )


@frees_scratch
def train_latency_model(
    batches: DataFrame, records: DataFrame, train_before: datetime, output_dir: str
) -> DataFrame:
    """Fit log latency on successful batches before `train_before` and predict it for the later ones.

    Saves the model, the predictions, and a report comparing it with a baseline that always predicts the median.
    """
    train_df, test_df = _train_test_split(
        batches.filter("error_code IS NULL AND latency_us > 0"), records, train_before
    )
    latency_seconds = F.col("latency_us") / clock.MICROS_PER_SECOND
    model = _fit(
        train_df, F.log(latency_seconds), "gaussian", math.log(0.001), math.log(0.1)
    )

    predicted_seconds = F.greatest(
        F.round(F.exp("prediction"), _DECIMALS), F.lit(10.0**-_DECIMALS)
    )
    scored = model.predict(test_df).select(
        "batch_id",
        "records",
        latency_seconds.alias("actual_seconds"),
        predicted_seconds.alias("predicted_seconds"),
    )
    predictions = store(scored, f"{output_dir}/predictions")

    def mean_abs_log_error(prediction: Column) -> Column:
        return F.avg(F.abs(F.log(prediction / F.col("actual_seconds"))))

    metrics = predictions.agg(
        F.count("*").alias("batches"),
        mean_abs_log_error(F.col("predicted_seconds")).alias("mean_log_error"),
        mean_abs_log_error(
            train_df.select(F.percentile_approx(latency_seconds, 0.5)).scalar()
        ).alias("baseline_mean_log_error"),
    )
    add_report(
        batches.sparkSession,
        output_dir,
        **model.save(output_dir),
        **metrics.first().asDict(),
    )
    return predictions


@frees_scratch
def train_failure_model(
    batches: DataFrame, records: DataFrame, train_before: datetime, output_dir: str
) -> DataFrame:
    """Fit a logistic model on batches before `train_before` and predict `failure_risk` for the later ones.

    Saves the model, the predictions, and a report with ROC AUC and calibration metrics.
    """
    train_df, test_df = _train_test_split(batches, records, train_before)
    failed = F.col("error_code").isNotNull()
    model = _fit(train_df, failed.cast("double"), "binomial", 0.01, 0.1)

    risk = F.round("prediction", _DECIMALS)
    scored = model.predict(test_df).select(
        "batch_id", "records", failed.alias("failed"), risk.alias("failure_risk")
    )
    predictions = store(scored, f"{output_dir}/predictions")
    add_report(
        batches.sparkSession,
        output_dir,
        **model.save(output_dir),
        **_evaluate_risk_model(predictions),
    )
    return predictions


def _evaluate_risk_model(predictions: DataFrame) -> dict:
    """Compute calibration metrics and ROC AUC, the probability that a failed batch outranks a successful one."""
    counts_by_risk = predictions.groupBy("failure_risk").agg(
        F.count_if("failed").alias("bad"),
        F.count_if(~F.col("failed")).cast("double").alias("good"),
        F.sum("failure_risk").alias("risk"),
    )
    ranked = OrderedGroups(predictions, [], ["failure_risk"]).scan(
        counts_by_risk, good_so_far=running_sum(F.col("good"))
    )
    successes_below = F.col("good_so_far") - F.col("good") / 2
    failures, successes = F.sum("bad"), F.sum("good")
    metrics = ranked.withColumn("wins", successes_below * F.col("bad")).agg(
        failures.alias("failed_batches"),
        F.try_divide(F.sum("wins"), failures * successes).alias("area_under_roc"),
        (failures / (failures + successes)).alias("failed_share"),
        (F.sum("risk") / (failures + successes)).alias("mean_risk"),
    )
    return metrics.first().asDict()

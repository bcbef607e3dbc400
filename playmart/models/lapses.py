"""Predict churn: which recently active users will be inactive for the next four weeks."""

import uuid
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import DAY_MS, epoch_millis, is_valid_timestamp
from playmart.functions.values import all_not_null
from playmart.models.scores import report_score
from playmart.session import checkpoint_df
from playmart.warehouse import Table, Warehouse

HORIZON_DAYS = 28

CHURN_RISKS = Table(
    "lapse_risks",
    {"user_id": "bigint", "lapsed": "boolean", "lapse_probability": "double"},
    key=["user_id"],
)

# Per-user features as of the cutoff. `age` is the number of days from an event to the cutoff.
_FEATURES = (
    "log1p(min(age))",
    f"min(age) / {HORIZON_DAYS}",
    "log1p(count_if(age <= 7))",
    f"log1p(count_if(age <= {HORIZON_DAYS}))",
    f"log1p(bit_count(bit_or(IF(age <= {HORIZON_DAYS}, shiftleft(1, int(age)), 0))))",
    "sign(count_if(age IS NOT NULL AND page = 'CloseAccount'))",
    "count_if(age IS NOT NULL AND level = 'paid') / greatest(count(age), 1)",
)


def build_churn_features(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features and labels for the users active in the four weeks before `cutoff`.

    To avoid leakage, `features` and `idle_days` use only events before the cutoff. Later events
    determine only the `lapsed` label.
    """
    days_before = (epoch_millis(cutoff) - F.col("ts")) / DAY_MS
    horizon_end = epoch_millis(cutoff + timedelta(days=HORIZON_DAYS))
    valid_events = events.where(
        all_not_null("userid") & is_valid_timestamp() & (F.col("ts") < horizon_end)
    )
    users = (
        valid_events.withColumn("age", F.when(days_before > 0, days_before))
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            F.min("age").alias("idle_days"),
            F.every(all_not_null("age")).alias("lapsed"),
            F.expr(f"array({', '.join(_FEATURES)}) AS features"),
        )
    )
    active_users = users.where(F.col("idle_days") <= HORIZON_DAYS)
    return active_users.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("lapsed").cast("double"),
        }
    )


def train_model(warehouse: Warehouse, events: DataFrame, cutoff: datetime) -> str:
    """Fit a logistic regression on the users active at `cutoff`, save it and return its path."""
    # One all-zero example per class keeps the fit well defined if all users have the same label.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_FEATURES)))
    prior = events.sparkSession.range(2, numPartitions=1).select(
        zero_vector, F.expr("double(id)")
    )
    examples = checkpoint_df(
        build_churn_features(events, cutoff).select("features", "label").union(prior)
    )
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(examples)
    path = f"{warehouse.location}/_models/lapses-{uuid.uuid4().hex}"
    model.save(path)
    return path


def score_users(
    warehouse: Warehouse, events: DataFrame, cutoff: datetime, model_path: str
) -> None:
    """Score the users active at `cutoff` with the saved model and write their churn risk.

    The ROC AUC is reported against a baseline that ranks users by days of inactivity.
    """
    predictions = LogisticRegressionModel.load(model_path).transform(
        build_churn_features(events, cutoff)
    )
    probability = vector_to_array("probability")[1].alias("lapse_probability")
    scored = checkpoint_df(
        predictions.select("user_id", "lapsed", "label", "idle_days", probability)
    )
    warehouse.overwrite(CHURN_RISKS, scored)
    auc_scores = [
        BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0).evaluate(
            scored
        )
        for score_col in ("lapse_probability", "idle_days")
    ]
    report_score(warehouse, CHURN_RISKS.name, "area under the ROC curve", *auc_scores)

"""Record each model's holdout score alongside that of a simple baseline."""

import logging

from pyspark.sql import functions as F

from playmart.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

MODEL_SCORES = Table(
    "model_scores",
    {"model": "string", "metric": "string", "score": "double", "baseline": "double"},
)


def report_score(
    warehouse: Warehouse,
    model: str,
    metric: str,
    score: float | None,
    baseline: float | None,
) -> None:
    """Log an evaluation result and append it to `MODEL_SCORES`."""
    log.info(
        "%s: %s is %s, against %s for the baseline", model, metric, score, baseline
    )
    literals = (F.lit(value) for value in (model, metric, score, baseline))
    score_df = (
        warehouse.spark.range(1, numPartitions=1)
        .select(*literals)
        .toDF(*MODEL_SCORES.columns)
    )
    warehouse.append(MODEL_SCORES, score_df)

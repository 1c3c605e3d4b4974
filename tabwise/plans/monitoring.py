"""Jobs that score deployed models against observed outcomes in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.operators import evaluation
from tabwise.sources.tables import read_table


def with_label(preds: DataFrame) -> DataFrame:
    """Adds ``label``: 1 for outcome Yes, 0 for No and NULL otherwise."""
    label = F.when(F.col("outcome") == "Yes", F.lit(1)).when(F.col("outcome") == "No", F.lit(0))
    return preds.withColumn("label", label.cast("int"))


def labelled_predictions(log: DataFrame) -> DataFrame:
    """Each prediction once, with its label.

    Rows sharing a prediction_id are exact resends, so keeping one per id loses nothing.
    """
    return with_label(log.dropDuplicates(["prediction_id"]))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of each deployed model."""
    preds = labelled_predictions(read_table(spark, tables_dir, "prediction_log"))
    return evaluation.confusion(preds, ["run_id"])


def auc_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of each deployed model's scores."""
    preds = labelled_predictions(read_table(spark, tables_dir, "prediction_log"))
    return evaluation.auc_roc(preds, ["run_id"])


def calibration(preds: DataFrame) -> DataFrame:
    """Predicted against observed rates of each model, by ten score bands of equal width.

    A band has its lower edge; the last has both. Scores outside [0, 1] and
    rows without a label are left out. ``brier_score`` and
    ``calibration_error`` belong to the model and repeat on its bands.
    """
    s = F.col("score")
    band = sum(((s >= F.lit(i / 10)).cast("int") for i in range(1, 10)), F.lit(1))
    rows = preds.where(F.col("label").isNotNull() & ~F.isnan(s) & s.between(0.0, 1.0))
    bands = rows.groupBy("run_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("observed_rate"),
        F.sum((s - F.col("label")) ** 2).alias("squares"))
    model = Window.partitionBy("run_id")
    gap = F.abs(F.col("mean_score") - F.col("observed_rate"))
    total = F.sum("n").over(model)
    return bands.select("run_id", "band", "n", "mean_score", "observed_rate",
                        (F.sum("squares").over(model) / total).alias("brier_score"),
                        (F.sum(gap * F.col("n")).over(model) / total).alias("calibration_error"))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each deployed model's scores can be read as probabilities, band by band."""
    return calibration(labelled_predictions(read_table(spark, tables_dir, "prediction_log")))


def evaluate(spark: SparkSession, tables_dir: str,
             metrics=evaluation.METRICS) -> DataFrame:
    """The requested metrics of each deployed model, rounded to 4 places, plus test_size."""
    preds = labelled_predictions(read_table(spark, tables_dir, "prediction_log"))
    return evaluation.metric_set(preds, ["run_id"], metrics)


def monthly_model_metrics(preds: DataFrame) -> DataFrame:
    """Per model and month of scoring: predictions, labelled, coverage, accuracy, F1, ROC area."""
    by = ["run_id", "month"]
    rows = preds.withColumn("month", F.date_format("scored_at", "yyyy-MM"))
    counts = rows.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("predictions"),
        F.count("label").cast("bigint").alias("labelled"))
    labelled = rows.where(F.col("label").isNotNull())
    conf = evaluation.confusion(labelled, by).select(*by, "accuracy", "f1")
    auc = evaluation.auc_roc(labelled, by).select(*by, "auc_roc")
    j = counts.join(conf, by, "left").join(auc, by, "left")
    return j.select(*by, "predictions", "labelled",
                    (F.col("labelled") / F.col("predictions")).alias("coverage"),
                    F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
                    F.coalesce("f1", F.lit(0.0)).alias("f1"), "auc_roc")


def live_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deployed model's performance by month of scoring, as outcomes arrive."""
    preds = labelled_predictions(read_table(spark, tables_dir, "prediction_log"))
    return monthly_model_metrics(preds)


_ONCE = "(SELECT DISTINCT ON (prediction_id) *, CASE outcome WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label FROM prediction_log)"

MODEL_CONFUSION_SQL = f"""
SELECT run_id, (tp + fp + tn + fn)::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn,
       fn::BIGINT AS fn,
       CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM (SELECT run_id,
             count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
             count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn
      FROM {_ONCE} WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id)
"""

MODEL_ROC_AREA_SQL = f"""
WITH s AS (SELECT * FROM {_ONCE} WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
     g AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY run_id, score),
     w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT run_id, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc_roc
FROM w GROUP BY run_id
"""

MODEL_METRIC_SET_SQL = f"""
WITH conf AS ({MODEL_CONFUSION_SQL}), auc AS ({MODEL_ROC_AREA_SQL}),
     sizes AS (SELECT run_id, count(*)::DOUBLE AS test_size FROM {_ONCE} WHERE label IS NOT NULL GROUP BY run_id),
     wide AS (SELECT sizes.run_id, sizes.test_size, coalesce(conf.accuracy, 0.0) AS accuracy,
                     coalesce(conf.precision, 0.0) AS precision, coalesce(conf.recall, 0.0) AS recall,
                     coalesce(conf.f1, 0.0) AS f1, auc.auc_roc
              FROM sizes LEFT JOIN conf ON sizes.run_id = conf.run_id
                         LEFT JOIN auc ON sizes.run_id = auc.run_id)
SELECT run_id, 'accuracy' AS metric, floor(accuracy * 10000 + 0.5) / 10000 AS value FROM wide
UNION ALL SELECT run_id, 'precision', floor(precision * 10000 + 0.5) / 10000 FROM wide
UNION ALL SELECT run_id, 'recall', floor(recall * 10000 + 0.5) / 10000 FROM wide
UNION ALL SELECT run_id, 'f1', floor(f1 * 10000 + 0.5) / 10000 FROM wide
UNION ALL SELECT run_id, 'auc_roc', floor(auc_roc * 10000 + 0.5) / 10000 FROM wide
UNION ALL SELECT run_id, 'test_size', test_size FROM wide
"""

MONTHLY_MODEL_METRICS_SQL = f"""
WITH s AS (SELECT *, strftime(scored_at, '%Y-%m') AS month FROM {_ONCE}),
     counts AS (SELECT run_id, month, count(*) AS predictions, count(label) AS labelled
                FROM s GROUP BY run_id, month),
     conf AS (SELECT run_id, month,
                     count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
                     count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
                     count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
                     count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn
              FROM s WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id, month),
     a AS (SELECT * FROM s WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
     g AS (SELECT run_id, month, score, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg FROM a GROUP BY run_id, month, score),
     w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, month ORDER BY score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
     ac AS (SELECT run_id, month, sum(pos) AS pos, sum(neg) AS neg,
                   sum(pos * (below + neg / 2.0)) AS wins FROM w GROUP BY run_id, month)
SELECT counts.run_id, counts.month, counts.predictions::BIGINT AS predictions,
       counts.labelled::BIGINT AS labelled, counts.labelled / counts.predictions AS coverage,
       coalesce(CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END, 0.0) AS accuracy,
       coalesce(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END, 0.0) AS f1,
       CASE WHEN ac.pos = 0 OR ac.neg = 0 OR ac.pos IS NULL THEN NULL
            ELSE ac.wins / (ac.pos * ac.neg) END AS auc_roc
FROM counts
LEFT JOIN conf ON counts.run_id = conf.run_id AND counts.month = conf.month
LEFT JOIN ac ON counts.run_id = ac.run_id AND counts.month = ac.month
"""

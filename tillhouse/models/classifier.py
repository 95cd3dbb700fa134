"""Shared binary classification utilities: target encoding, training, scoring and evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.operators.relational import single_row_df, union_all
from tillhouse.sources.store import Commit

# String features are hashed to avoid collecting their distinct values on one machine.
HASHED_FEATURES = 4096
REGULARIZATION = 0.001
# Each iteration is a full pass over the training data, and a tighter tolerance does not change the ranking.
TOLERANCE = 1e-4


def with_target_encoding(
    examples: DataFrame, label: str, prior_weights: Mapping[str, int], commit: Commit
) -> DataFrame:
    """Replace each key column with its smoothed positive rate in the training data, minus the base rate.

    `prior_weights` gives, per key column, the pseudo-count at the base rate used to smooth rare values.
    Training rows use leave-one-out encoding. The counts are saved with the model.
    """
    train_df = examples.where("is_training")
    base_rate = train_df.selectExpr(f"coalesce(avg(int({label})), 0.5)").first()[0]
    encoding_tables = commit.replace_all(
        {
            f"history/{key}": train_df.groupBy(key).agg(
                expr("count(*) AS n_rows"),
                expr(f"count_if({label}) - count(*) * {base_rate}D AS surplus"),
            )
            for key in prior_weights
        }
    )
    for key, prior_weight in prior_weights.items():
        row_residual = f"if(is_training, int({label}) - {base_rate}D, 0)"
        examples = examples.join(
            encoding_tables[f"history/{key}"], key, "left"
        ).selectExpr(
            f"* EXCEPT ({key}, n_rows, surplus)",
            f"(surplus - {row_residual}) / (n_rows - int(is_training) + {prior_weight}) AS {key}_history",
        )
    return examples


def train_and_score(
    examples: DataFrame, key: str, label: str, commit: Commit
) -> DataFrame:
    """Train on the `is_training` rows, score the holdout rows, and save the model, scores and metrics.

    All columns except `key`, `label` and `is_training` are features. Scoring reloads the saved model,
    since that is the artifact that gets served.
    """
    feature_cols = [
        column
        for column in examples.columns
        if column not in (key, label, "is_training")
    ]
    fit(examples.where("is_training"), feature_cols, label).save(
        commit.new_path("model")
    )
    model = PipelineModel.load(commit.new_path("model"))
    scores = commit.replace(
        "scores",
        score(model, examples.where("NOT is_training")).select(
            key, label, "probability"
        ),
    )
    commit.replace("quality", quality(scores, label))
    return scores


def fit(train_df: DataFrame, feature_cols: Sequence[str], label: str) -> PipelineModel:
    """Fit a logistic regression. One dummy row per class keeps it well defined when the data lacks a class."""
    dummy_rows = single_row_df(train_df.sparkSession).selectExpr(
        f"explode(array(false, true)) AS {label}"
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=HASHED_FEATURES,
        ),
        LogisticRegression(
            family="binomial",
            regParam=REGULARIZATION,
            tol=TOLERANCE,
            probabilityCol="probabilities",
        ),
    ]
    labelled = (
        union_all([train_df, dummy_rows])
        .fillna(0)
        .selectExpr("*", f"double({label}) AS label")
    )
    return Pipeline(stages=stages).fit(labelled)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class `probability` predicted by a fitted or loaded model."""
    scored = model.transform(df.fillna(0))
    return scored.select(
        *df.columns, vector_to_array("probabilities")[1].alias("probability")
    )


def quality(scores: DataFrame, label: str) -> DataFrame:
    """Return a single row of ranking and calibration metrics, including ROC AUC and Brier score."""
    has_both_classes = scores.select(label).distinct().count() == 2
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = (
        evaluator.evaluate(
            scores.selectExpr("probability", f"double({label}) AS label")
        )
        if has_both_classes
        else None
    )
    return scores.agg(
        expr("count(*) AS n_rows"),
        expr(f"avg(int({label})) AS observed_rate"),
        expr("avg(probability) AS predicted_rate"),
        expr(f"avg(pow(probability - int({label}), 2)) AS brier_score"),
        lit(roc_auc).cast("double").alias("roc_auc"),
    )

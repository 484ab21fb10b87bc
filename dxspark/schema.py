"""Column names, codes and table schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

N_FEATURES = 30

# Raw diagnosis codes and the class each one maps to; anything else is unmapped.
LABEL_CODES = {"B": 0, "M": 1}

# Display names of the two classes.
CLASS_NAMES = {0: "Benign", 1: "Malignant"}

# Decision rule defaults: evaluation threshold, sweep candidates, objective weights.
DEFAULT_THRESHOLD = 0.4
DEFAULT_THRESHOLDS = [0.3, 0.4, 0.5, 0.6, 0.7]
FALLBACK_THRESHOLD = 0.5
SENSITIVITY_WEIGHT = 0.7
SPECIFICITY_WEIGHT = 0.3

# Quality limits: minimum sensitivity and maximum false negatives.
MIN_SENSITIVITY = 0.8
MAX_FALSE_NEGATIVES = 5

# Probability clipping used by every cross-entropy.
EPS = 1e-15

# Positive-class training weight.
CLASS_WEIGHT = 2.0


def feature_names(n: int = N_FEATURES) -> list[str]:
    return [f"feature_{i}" for i in range(n)]


def _features(n: int = N_FEATURES) -> list[T.StructField]:
    return [T.StructField(f, T.DoubleType(), True) for f in feature_names(n)]


def raw_schema(n: int = N_FEATURES) -> T.StructType:
    """Headerless raw CSV: id, diagnosis, feature_0 .. feature_{n-1}."""
    return T.StructType(
        [T.StructField("id", T.LongType(), True), T.StructField("diagnosis", T.StringType(), True)]
        + _features(n)
    )


SPECIMENS = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("site", T.StringType(), True),
        T.StructField("diagnosis", T.StringType(), True),
    ]
    + _features()
)

ARRIVALS = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("site", T.StringType(), True),
        T.StructField("measured_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + _features()
)

MODELS = T.StructType(
    [
        T.StructField("model_id", T.IntegerType(), True),
        T.StructField("layer", T.IntegerType(), True),
        T.StructField("unit", T.IntegerType(), True),
        T.StructField("weights", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("bias", T.DoubleType(), True),
    ]
)

SCALERS = T.StructType(
    [
        T.StructField("model_id", T.IntegerType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("feature", T.StringType(), True),
        T.StructField("min", T.DoubleType(), True),
        T.StructField("max", T.DoubleType(), True),
    ]
)

SCORE_LOG = T.StructType(
    [
        T.StructField("score_id", T.LongType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("model_id", T.IntegerType(), True),
        T.StructField("scored_at", T.TimestampType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

TRAIN_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("hidden_dims", T.ArrayType(T.IntegerType(), True), True),
        T.StructField("learning_rate", T.DoubleType(), True),
        T.StructField("class_weight", T.DoubleType(), True),
        T.StructField("epochs", T.IntegerType(), True),
        T.StructField("random_seed", T.IntegerType(), True),
        T.StructField("patience", T.IntegerType(), True),
        T.StructField("min_improvement", T.DoubleType(), True),
        T.StructField("min_epochs", T.IntegerType(), True),
        T.StructField("performance_threshold", T.DoubleType(), True),
        T.StructField("excellence_threshold", T.DoubleType(), True),
        T.StructField("max_tiny_improvements", T.IntegerType(), True),
        T.StructField("absolute_max_epochs", T.IntegerType(), True),
    ]
)

EPOCH_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("epoch", T.IntegerType(), True),
        T.StructField("train_loss", T.DoubleType(), True),
        T.StructField("val_loss", T.DoubleType(), True),
        T.StructField("train_acc", T.DoubleType(), True),
        T.StructField("val_acc", T.DoubleType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("lang", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("n_chars", T.LongType(), True),
    ]
)

LABELS = T.StructType(
    [
        T.StructField("doc_id", T.LongType(), True),
        T.StructField("quality", T.IntegerType(), True),
        T.StructField("toxic", T.IntegerType(), True),
    ]
)

TABLE_SCHEMAS = {
    "specimens": SPECIMENS,
    "arrivals": ARRIVALS,
    "models": MODELS,
    "scalers": SCALERS,
    "score_log": SCORE_LOG,
    "train_runs": TRAIN_RUNS,
    "epoch_log": EPOCH_LOG,
    "documents": DOCUMENTS,
    "labels": LABELS,
}

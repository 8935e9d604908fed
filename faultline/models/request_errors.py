"""Prediction of a request's error probability from features available before the response.

The model uses the requested resource and the user agent, but not the client IP: addresses churn too
quickly to generalize to another day. This also lets identical requests form one weighted example.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import lines
from faultline.functions.addresses import url_path, url_route
from faultline.models.fitting import StoppingCriteria
from faultline.sources.scratch import materialize
from faultline.sources.topics import RECORD_ID

FEATURE_CROSSES = (
    ("path",),
    ("route",),
    ("section",),
    ("extension",),
    ("agent", "direct"),
    ("agent", "route"),
    ("method", "direct", "route"),
)
"""The request features and feature crosses whose values each get a weight."""

NUM_FEATURES = 2**16
PRIOR_PRECISION = 5.0
"""The L2 penalty, in units of single requests, so that regularization weakens as the history grows."""

_DECIMALS = 4


def fit_error_model(
    history: DataFrame,
    path: str,
    num_features: int = NUM_FEATURES,
    stopping_criteria: StoppingCriteria = StoppingCriteria(),
) -> PipelineModel | None:
    """Fit a logistic regression on past requests and save it to ``path``. Return None unless both classes occur.

    Features are hashed into ``num_features`` buckets. Increase it for a site with more high-traffic paths than buckets.
    """
    features = _extract_features(history).drop(*RECORD_ID)
    feature_counts = _with_hashed_features(features.groupBy(features.columns).count())
    examples = materialize(
        feature_counts.select(
            "traits", "count", F.col("is_error").cast("int").alias("label")
        )
    )
    total, errors = examples.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    if errors in (0, total):
        return None

    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=PRIOR_PRECISION / total, standardization=False
    )
    stopping_criteria.fit(estimator, hasher.transform(examples)).save(path)
    # Reload to drop the training summary, which would serialize the session into every scoring task.
    return PipelineModel([hasher, LogisticRegressionModel.load(path)])


def predict_errors(model: PipelineModel | None, requests: DataFrame) -> DataFrame:
    """Predict each distinct request's ``error_chance``, clipped to exclude 0 and 1; 0.5 without a model."""
    features = _extract_features(requests)
    if model is None:
        return features.select(*RECORD_ID, "is_error", F.lit(0.5).alias("error_chance"))
    epsilon = 10.0**-_DECIMALS
    probability = F.round(vector_to_array(F.col("probability"))[1], _DECIMALS)
    clipped = F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
    return model.transform(_with_hashed_features(features)).select(
        *RECORD_ID, "is_error", clipped.alias("error_chance")
    )


def _extract_features(requests: DataFrame) -> DataFrame:
    """Return deduplicated requests with the ``is_error`` label and their features, none of which leaks the label."""
    return requests.select(
        *RECORD_ID,
        "is_error",
        "method",
        url_path("url").alias("path"),
        lines.agent_product("log_line").alias("agent"),
        lines.is_direct("log_line").alias("direct"),
    ).distinct()


def _with_hashed_features(features: DataFrame) -> DataFrame:
    """Add feature hashes as ``traits``, so the model has a fixed size, needs no vocabulary and scores without a join."""
    path_features = {
        "route": url_route("path"),
        "section": F.regexp_replace(
            F.substring_index("path", "/", 2), r"\b[^\W\d]*+\d\w*", "0"
        ),
        "extension": F.regexp_extract("path", r"\.(\w+)\z", 1),
    }
    feature_hashes = F.array(
        *(F.hash(F.lit("+".join(names)), *names) for names in FEATURE_CROSSES)
    )
    return features.withColumns(path_features).withColumn("traits", feature_hashes)

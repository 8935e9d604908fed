"""Models of client behaviour: supervised abuse classification and client clustering."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.analyses.tuning import get_latest_labels
from faultline.functions import lines
from faultline.models.fitting import StoppingCriteria
from faultline.operators.holdout import last_day_start
from faultline.policy import IP, MIN_SERVER_ERROR_STATUS
from faultline.sources.scratch import materialize

# HTTP statuses indicating that the server denied the request.
DENIED_STATUSES = (401, 403, 429)

CLUSTER_FEATURES = (
    "client_error_share",
    "server_error_share",
    "non_get_share",
    "url_variety",
)
NUM_CLUSTERS = 5

_RESTARTS = 3
_MAX_RESTARTS = 50


def build_client_profiles(requests: DataFrame) -> DataFrame:
    """Return the ``requests`` count per ``ip`` and the share of requests showing each behaviour."""
    status = F.col("status")
    conditions = {
        "client_error_share": F.col("is_error") & (status < MIN_SERVER_ERROR_STATUS),
        "server_error_share": status >= MIN_SERVER_ERROR_STATUS,
        "non_get_share": F.col("method") != "GET",
        "not_found_share": status == 404,
        "denied_share": status.isin(*DENIED_STATUSES),
        "direct_share": lines.is_direct("log_line"),
    }
    return requests.groupBy("ip").agg(
        F.count("*").alias("requests"),
        *(
            (F.count_if(condition) / F.count("*")).alias(name)
            for name, condition in conditions.items()
        ),
        (F.count_distinct("url") / F.count("*")).alias("url_variety"),
    )


def _abuse_features() -> Column:
    """Build the feature array: behaviour shares and interaction terms that separate malicious from benign errors.

    A scanner gets 404s on many distinct URLs with no referrer, and a brute-force attacker has its POSTs
    denied; an outdated app or a visitor following dead links does neither. Every feature is also
    included with a weight that discounts clients with few requests.
    """
    not_found = F.col("not_found_share")
    denied = F.col("denied_share")
    direct = F.col("direct_share")
    features = [
        *(F.col(name) for name in CLUSTER_FEATURES),
        not_found,
        denied,
        direct,
        not_found * direct,
        not_found * direct * F.col("url_variety"),
        not_found * F.col("non_get_share"),
        denied * F.col("non_get_share"),
    ]
    volume_weight = F.col("requests") / (F.col("requests") + IP.min_requests_to_alert)
    return F.array(
        volume_weight, *features, *(feature * volume_weight for feature in features)
    )


def score_abuse(
    requests: DataFrame,
    labels: DataFrame,
    stopping_criteria: StoppingCriteria = StoppingCriteria(),
) -> DataFrame:
    """Compute each client's abuse ``score``. The last day of labels is held out as the test split."""
    labeled_at = F.col("labeled_at")
    split = (
        F.when(labeled_at.isNull(), "unlabeled")
        .when(labeled_at >= last_day_start(labels, "labeled_at"), "test")
        .otherwise("train")
    )
    profiles = build_client_profiles(requests).filter(F.col("ip") != "")
    clients = materialize(
        profiles.join(get_latest_labels(labels), "ip", "left").withColumn(
            "split", split
        )
    )
    clients = clients.withColumn("features", _abuse_features())

    training = clients.filter(F.col("split") == "train")
    if training.select("abusive").distinct().count() < 2:
        return clients.select("ip", "requests", "split", F.lit(0.5).alias("score"))
    estimator = LogisticRegression(labelCol="abusive", regParam=0.02)
    model = stopping_criteria.fit(
        estimator, training.withColumn("features", array_to_vector(F.col("features")))
    )
    terms = F.zip_with(
        "features",
        F.lit(model.coefficients.toArray()),
        lambda value, weight: value * weight,
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return clients.select(
        "ip", "requests", "split", F.round(1 / (1 + F.exp(-log_odds)), 6).alias("score")
    )


def cluster_clients(requests: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return the behaviour features and k-means ``cluster`` of each client with enough requests."""
    has_min_requests = F.col("requests") >= IP.min_requests_to_calibrate
    clients = materialize(
        build_client_profiles(requests)
        .filter(has_min_requests)
        .select("ip", *CLUSTER_FEATURES)
    )
    point = F.array(*CLUSTER_FEATURES)
    points = materialize(
        clients.groupBy(point.alias("point")).agg(F.count("*").alias("clients"))
    )

    sample_points = [row.point for row in points.take(num_clusters + 1)]
    if len(sample_points) <= num_clusters:
        cluster_id = (
            F.array_position(
                F.lit(sorted(sample_points)).cast("array<array<double>>"), point
            )
            - 1
        )
        return clients.withColumn("cluster", cluster_id.cast("int"))
    model = _fit_best_kmeans(
        points.withColumn("features", array_to_vector(F.col("point"))), num_clusters
    )
    return model.transform(clients.withColumn("features", array_to_vector(point))).drop(
        "features"
    )


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost model from several restarts, discarding any with an empty cluster."""
    models = []
    for seed in range(_MAX_RESTARTS):
        kmeans = KMeans(
            k=num_clusters,
            weightCol="clients",
            predictionCol="cluster",
            seed=seed,
            maxIter=100,
            tol=1e-3,
        )
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes):
            models.append(model)
        if len(models) == _RESTARTS:
            break
    if not models:
        raise RuntimeError(
            f"k-means found no {num_clusters} clusters in {_MAX_RESTARTS} starts"
        )
    return min(models, key=lambda model: model.summary.trainingCost)

"""Error attribution to clients and URLs, using ridge regression on both.

A request's outcome is modelled as the overall error rate plus a client effect plus a URL effect.
Given the URL effects, each client's effect has a closed form. Substituting it leaves one linear
system over URLs, which is solved by preconditioned conjugate gradients. The vectors and the matrix
of client-URL pairs are DataFrames, so neither has to fit in one machine's memory.
During iteration, the ``ip`` and ``url`` columns hold surrogate keys in place of the long strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.numbers import rate
from faultline.policy import ENTITY_RULES
from faultline.sources.scratch import (
    cached,
    materialize,
    materialize_with_metrics,
    tidy,
)

PENALTY = {rule.dimension: rule.min_requests_to_calibrate for rule in ENTITY_RULES}
"""The L2 penalty: each effect is shrunk as if its entity had this many extra requests at the overall error rate."""

MAX_ERROR = 0.0009
REQUESTS_PER_SALT = 1_000_000

_OPPOSITE_SIDE = {"ip": "url", "url": "ip"}
_MAX_ITERATIONS = 1_000


@tidy
def split_blame(
    requests: DataFrame,
    max_error: float = MAX_ERROR,
    requests_per_salt: int = REQUESTS_PER_SALT,
) -> DataFrame:
    """Estimate each client's and URL's ``effect`` on the error rate, guaranteed within ``max_error`` of the optimum."""
    pairs = requests.groupBy("ip", "url").agg(
        F.count("*").alias("requests"), F.count_if("is_error").alias("failures")
    )
    pairs = materialize(pairs)
    ips, urls = (
        _index_entities(pairs, side, requests_per_salt) for side in _OPPOSITE_SIDE
    )
    overall_rate = ips.agg(rate(F.sum("ip_errors"), F.sum("ip_total"))).first()[0]
    for side, entities in {"ip": ips, "url": urls}.items():
        pairs = (
            pairs.withColumnRenamed(side, "entity")
            .join(entities, "entity")
            .drop("entity")
        )
    pairs = materialize(pairs)

    with cached(_salt_and_partition(pairs, "url")) as pairs_by_url, cached(
        _salt_and_partition(pairs, "ip")
    ) as pairs_by_ip:
        url_effects = _solve_linear_system(
            _build_linear_system(pairs, overall_rate),
            pairs_by_url,
            pairs_by_ip,
            max_error,
        )
        explained_errors = materialize(
            _aggregate_messages(
                url_effects, "url", F.col("effect"), pairs_by_url
            ).select("ip", "received")
        )
    ip_effect = (
        _excess_errors("ip", overall_rate) - F.col("received")
    ) / _regularized_weight("ip")
    ips = ips.join(explained_errors, "ip").withColumn("effect", ip_effect)
    urls = urls.join(url_effects.select("url", "effect"), "url")
    return _format_effects(ips, "ip").unionByName(_format_effects(urls, "url"))


def _index_entities(pairs: DataFrame, side: str, requests_per_salt: int) -> DataFrame:
    """Return each client or URL with its totals, a surrogate key and the number of salts its pairs need."""
    entities = pairs.groupBy(F.col(side).alias("entity")).agg(
        F.sum("requests").alias(f"{side}_total"),
        F.sum("failures").alias(f"{side}_errors"),
        F.ceil(F.sum("requests") / requests_per_salt).alias(f"{side}_salts"),
    )
    return materialize(entities.withColumn(side, F.monotonically_increasing_id()))


def _entity_columns(side: str) -> list[str]:
    return [side, f"{side}_total", f"{side}_salts"]


def _regularized_weight(side: str) -> Column:
    return F.col(f"{side}_total") + PENALTY[side]


def _excess_errors(side: str, overall_rate: float) -> Column:
    """Return an entity's observed errors minus those expected at the overall rate."""
    return F.col(f"{side}_errors") - overall_rate * F.col(f"{side}_total")


def _salt_and_partition(pairs: DataFrame, side: str) -> DataFrame:
    """Partition and sort the materialized pairs once for all joins on ``side``, salting hot keys to limit skew."""
    other_side = _OPPOSITE_SIDE[side]
    salt = F.pmod(F.xxhash64(other_side), F.col(f"{side}_salts"))
    salted = pairs.select(
        side, salt.alias("salt"), "requests", *_entity_columns(other_side)
    )
    return salted.repartition(
        len(pairs.inputFiles()), side, "salt"
    ).sortWithinPartitions(side, "salt")


def _aggregate_messages(
    entities: DataFrame, side: str, value: Column, pairs: DataFrame
) -> DataFrame:
    """Return the request-weighted sum of ``value`` for each entity on the opposite side, as ``received``."""
    salt = F.explode(F.sequence(F.lit(0), F.col(f"{side}_salts") - 1))
    replicated = entities.select(side, value.alias("value"), salt.alias("salt"))
    weighted_sum = F.sum(F.col("requests") * F.col("value")).alias("received")
    return (
        pairs.join(replicated, [side, "salt"])
        .groupBy(*_entity_columns(_OPPOSITE_SIDE[side]))
        .agg(weighted_sum)
    )


def _build_linear_system(pairs: DataFrame, overall_rate: float) -> DataFrame:
    """Compute each URL's right-hand side (the initial ``residual``), matrix ``diagonal`` and ``row_sum``."""
    pair_weight = F.col("requests") / _regularized_weight("ip")
    return pairs.groupBy(*_entity_columns("url")).agg(
        (
            F.max(_excess_errors("url", overall_rate))
            - F.sum(pair_weight * _excess_errors("ip", overall_rate))
        ).alias("residual"),
        (_regularized_weight("url") - F.sum(pair_weight * F.col("requests"))).alias(
            "diagonal"
        ),
        (PENALTY["url"] + F.sum(pair_weight) * PENALTY["ip"]).alias("row_sum"),
    )


def _solve_linear_system(
    system: DataFrame, pairs_by_url: DataFrame, pairs_by_ip: DataFrame, max_error: float
) -> DataFrame:
    """Solve for each URL's ``effect`` using preconditioned conjugate gradients.

    The matrix is diagonally dominant with no positive off-diagonal entries, so the error of every
    effect is bounded by the maximum of ``abs(residual) / row_sum``. The bound also holds for client
    effects, which depend on a damped average of the URL effects.

    Each iteration is a single write, which also observes all the metrics that the next one needs.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    preconditioned = residual / F.col("diagonal")
    metric_exprs = (
        F.max(F.abs(residual) / F.col("row_sum")).alias("error"),
        F.sum(residual * preconditioned).alias("size"),
        F.sum(direction * product).alias("curvature"),
        F.sum(product * preconditioned).alias("overlap"),
        F.sum(product * product / F.col("diagonal")).alias("product_size"),
    )
    state = materialize(system).withColumns(
        {"effect": F.lit(0.0), "direction": preconditioned}
    )
    for _ in range(_MAX_ITERATIONS):
        ip_sums = _aggregate_messages(state, "url", direction, pairs_by_url)
        url_sums = _aggregate_messages(
            ip_sums, "ip", F.col("received") / _regularized_weight("ip"), pairs_by_ip
        ).select("url", "received")
        state = state.join(url_sums, "url").withColumn(
            "product", _regularized_weight("url") * direction - F.col("received")
        )
        state, metrics = materialize_with_metrics(state.drop("received"), *metric_exprs)
        if metrics.error is None or metrics.error <= max_error:
            return state

        step = metrics.size / metrics.curvature
        next_squared_norm = (
            metrics.size - 2 * step * metrics.overlap + step**2 * metrics.product_size
        )
        state = state.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * product,
            }
        )
        state = state.withColumn(
            "direction", preconditioned + next_squared_norm / metrics.size * direction
        )
    raise RuntimeError(f"the effects did not converge in {_MAX_ITERATIONS} iterations")


def _format_effects(entities: DataFrame, side: str) -> DataFrame:
    return entities.select(
        F.lit(side).alias("dimension"),
        "entity",
        F.col(f"{side}_total").alias("total"),
        F.col(f"{side}_errors").alias("errors"),
        "effect",
    )

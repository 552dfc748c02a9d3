"""Minimum-covariance-determinant estimates for many groups at once, in built-in SQL.

The estimate is the mean and covariance of the tightest majority of a group's vectors. It is found
by the concentration steps of Rousseeuw and Van Driessen (1999): keep the vectors nearest to the
present estimate, and estimate again. A step sums the vectors by narrow bands of distance, so it
shuffles a few hundred rows per group however large the group is.

A model is a row of means `m<i>` and of the Cholesky factor `l<i>_<j>` of the covariance.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    median,
    min_by,
    rint,
    struct,
)

from kithgraph.operators.skew import lookup_join_saved
from kithgraph.storage.scratch import ScratchTable, save_scratch_table

# Squared distances within about two percent of one another share a band.
_BANDS_PER_LOG = 50
# A fit ends when a step lowers the logarithm of its determinant by less than this.
_TOLERANCE = 0.01
_FIT_KEYS = ["group", "start"]


def fit_mcd(
    vectors: DataFrame, floors: Sequence[float], support: float
) -> ScratchTable:
    """One model per `group` of stored vectors `x0`, `x1`, ..., from the share `support` of them.

    `floors` are standard deviations whose squares are added to the diagonal. They keep a value
    that most vectors share from making the covariance singular. Each group is fitted from its mean
    and from its medians, and the lower determinant wins.
    """
    size = len(floors)
    models = save_scratch_table(
        _initial_models(vectors, floors), moving=count_if("moving")
    )
    while models.figures["moving"]:
        measured = with_distance(
            lookup_join_saved(vectors, models, ["group"], "inner"), size
        )
        stepped = _concentration_step(measured.where("moving"), floors, support)
        earlier = models
        models = save_scratch_table(
            stepped.union(models.frame.where("NOT moving")), moving=count_if("moving")
        )
        earlier.discard()
    best = min_by(struct(*_model_columns(size)), struct("log_determinant", "start"))
    return save_scratch_table(
        models.frame.groupBy("group").agg(best.alias("best")).select("group", "best.*")
    )


def with_distance(rows: DataFrame, size: int) -> DataFrame:
    """Add the squared Mahalanobis `distance` of each row's vector from the model beside it."""
    whitened = [
        f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
        for i in range(size)
    ]
    squares = " + ".join(f"z{i} * z{i}" for i in range(size))
    return rows.selectExpr("*", *whitened, f"{squares} AS distance")


def chi_square_quantile(chance: float, freedom: int) -> float:
    low, high = 0.0, 200.0 + 10 * freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, freedom) < chance
            else (low, middle)
        )
    return low


def _chi_square_cdf(value: float, freedom: int) -> float:
    half, shape = value / 2, freedom / 2
    return math.fsum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(100 + int(2 * half))
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    """The lower triangle of a matrix, row by row."""
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _model_columns(size: int) -> list[str]:
    return [
        *(f"m{i}" for i in range(size)),
        *(f"l{i}_{j}" for i, j in _lower_triangle_indices(size)),
    ]


def _initial_models(vectors: DataFrame, floors: Sequence[float]) -> DataFrame:
    size = len(floors)
    # Rounding bounds the distinct values that an exact median has to hold.
    summaries = vectors.groupBy("group").agg(
        *[avg(f"x{i}").alias(f"mean{i}") for i in range(size)],
        *[
            median(rint(col(f"x{i}") / floors[i] * 10)).alias(f"mid{i}")
            for i in range(size)
        ],
        *[
            covar_pop(f"x{i}", f"x{j}").alias(f"spread{i}_{j}")
            for i, j in _lower_triangle_indices(size)
        ],
    )
    starts = summaries.selectExpr(
        "*", "explode(array('mean', 'median')) AS start"
    ).selectExpr(
        *_FIT_KEYS,
        *[
            f"if(start = 'mean', mean{i}, mid{i} * {floors[i]}D / 10) AS m{i}"
            for i in range(size)
        ],
        *[
            f"if(start = 'mean', spread{i}_{j}, 0) AS c{i}_{j}"
            for i, j in _lower_triangle_indices(size)
        ],
    )
    return _with_cholesky_factor(starts, floors).selectExpr(
        *_FIT_KEYS,
        *_model_columns(size),
        "double('infinity') AS log_determinant",
        "true AS moving",
    )


def _concentration_step(
    measured: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """The next models. The band in which the majority ends counts in part, ties included."""
    size = len(floors)
    fit = [*_FIT_KEYS, "log_determinant"]
    band = floor(log(col("distance") + 1e-6) * _BANDS_PER_LOG)
    bands = measured.groupBy(*fit, band.alias("band")).agg(
        count("*").alias("n"),
        *[F.sum(f"x{i}").alias(f"s{i}") for i in range(size)],
        *[
            expr(f"sum(x{i} * x{j}) AS s{i}_{j}")
            for i, j in _lower_triangle_indices(size)
        ],
    )
    whole = Window.partitionBy(*fit)
    nearer = F.sum("n").over(whole.orderBy("band")) - col("n")
    majority = ceil(support * F.sum("n").over(whole))
    weight = greatest(least(majority - nearer, "n"), lit(0)) / col("n") / majority
    # The nearest vectors of a normal sample are tighter than all of it, by this much.
    widening = support / _chi_square_cdf(chi_square_quantile(support, size), size + 2)
    covariance = (
        "{0}D * (sum(weight * s{1}_{2}) - sum(weight * s{1}) * sum(weight * s{2}))"
    )
    moments = (
        bands.withColumn("weight", weight)
        .groupBy(*fit)
        .agg(
            *[expr(f"sum(weight * s{i}) AS m{i}") for i in range(size)],
            *[
                expr(covariance.format(widening, i, j)).alias(f"c{i}_{j}")
                for i, j in _lower_triangle_indices(size)
            ],
        )
    )
    lowered = " + ".join(f"2 * ln(l{i}_{i})" for i in range(size))
    return (
        _with_cholesky_factor(moments, floors)
        .withColumnRenamed("log_determinant", "before")
        .selectExpr(
            *_FIT_KEYS,
            *_model_columns(size),
            f"{lowered} AS log_determinant",
            f"before - log_determinant > {_TOLERANCE} AS moving",
        )
    )


def _with_cholesky_factor(moments: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Add the Cholesky factor of the covariances `c<i>_<j>`, with the floors on their diagonal."""
    factors = []
    for i, j in _lower_triangle_indices(len(floors)):
        rest = f"c{i}_{j}" + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        value = (
            f"sqrt({rest} + {floors[i] ** 2}D)" if i == j else f"({rest}) / l{j}_{j}"
        )
        factors.append(f"{value} AS l{i}_{j}")
    return moments.selectExpr("*", *factors)

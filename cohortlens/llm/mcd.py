"""Minimum covariance determinant (MCD) estimation for many groups at once, using only Spark built-in functions.

Uses the concentration steps of Rousseeuw and Van Driessen (1999) and the ridge regularization of Boudt et al. (2020).
A model is a struct of ``centre``, ``precision`` (the inverse scatter matrix in row-major order) and ``log_det``.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.storage import materialize

REWEIGHTING_QUANTILE = 0.975
_IQR_PER_SIGMA = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    powers = (shape + k for k in range(int(2 * x) + 60))
    return math.fsum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 200
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _expand_coordinates(points: DataFrame, n_dims: int) -> DataFrame:
    return points.selectExpr("*", *(f"point[{i}] AS x{i}" for i in range(n_dims))).drop(
        "point"
    )


def with_distances(
    points: DataFrame, models: DataFrame, n_dims: int, how: str = "inner"
) -> DataFrame:
    """Join points to models on ``group``, adding coordinates ``x0``... and the Mahalanobis ``squared_distance``.

    Both sides are flattened into scalar columns first. Indexing arrays in every term of the distance
    makes the generated code too large for the JVM to compile.
    """
    index_pairs = list(combinations_with_replacement(range(n_dims), 2))
    model_exprs = {f"centre{i}": f"model.centre[{i}]" for i in range(n_dims)}
    model_exprs |= {
        f"weight{i}_{j}": f"model.precision[{i * n_dims + j}] * {1 if i == j else 2}"
        for i, j in index_pairs
    }
    flat_models = models.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in model_exprs.items())
    ).drop("model")
    distance_sql = " + ".join(
        f"weight{i}_{j} * (x{i} - centre{i}) * (x{j} - centre{j})"
        for i, j in index_pairs
    )
    joined = _expand_coordinates(points, n_dims).join(flat_models, "group", how)
    return joined.withColumn("squared_distance", F.expr(distance_sql)).drop(
        *model_exprs
    )


def _build_model(
    centre: Sequence[str], scatter: Sequence[str], std_floors: Sequence[float]
) -> Column:
    """Build a model from centre and scatter SQL expressions, inverting the matrix with the sweep operator."""
    n_dims = len(std_floors)
    cells = list(scatter)
    for index, std_floor in enumerate(std_floors):
        cells[index * (n_dims + 1)] += f" + {std_floor**2}D"
    row = f"int(at div {n_dims})"
    column = f"(at % {n_dims})"
    pivot = f"done.cells[k * {n_dims + 1}]"
    sweep_sql = f"""CASE WHEN {row} = k AND {column} = k THEN -1 / cell
                     WHEN {row} = k OR {column} = k THEN cell / {pivot}
                     ELSE cell - done.cells[{row} * {n_dims} + k] * done.cells[k * {n_dims} + {column}] / {pivot} END"""
    return F.expr(f"""aggregate(
            sequence(0, {n_dims - 1}),
            struct(array({", ".join(cells)}) AS cells, 0D AS log_det, array({", ".join(centre)}) AS centre),
            (done, k) -> struct(transform(done.cells, (cell, at) -> {sweep_sql}) AS cells,
                                done.log_det + ln({pivot}) AS log_det, done.centre AS centre),
            done -> struct(done.centre AS centre, transform(done.cells, cell -> -cell) AS precision,
                           done.log_det AS log_det))""")


def _moment_model(std_floors: Sequence[float], fraction: float = 1.0) -> Column:
    """Aggregate the mean and covariance, correcting for truncation to the central ``fraction`` of a normal sample."""
    n_dims = len(std_floors)
    consistency_factor = (
        fraction / chi_square_cdf(chi_square_quantile(fraction, n_dims), n_dims + 2)
        if fraction < 1
        else 1.0
    )
    means = [f"avg(x{i})" for i in range(n_dims)]
    index_pairs = map(sorted, product(range(n_dims), repeat=2))
    scatter = [
        f"{consistency_factor}D * (avg(x{i} * x{j}) - {means[i]} * {means[j]})"
        for i, j in index_pairs
    ]
    return _build_model(means, scatter, std_floors)


def _median_model(std_floors: Sequence[float]) -> Column:
    """Aggregate the medians and a diagonal scatter matrix estimated from the interquartile ranges."""
    quartiles = [
        f"percentile_approx(x{i}, array(0.25, 0.5, 0.75))"
        for i in range(len(std_floors))
    ]
    quartile_pairs = product(quartiles, repeat=2)
    scatter = [
        f"pow(({a}[2] - {a}[0]) / {_IQR_PER_SIGMA}D, 2)" if a == b else "0D"
        for a, b in quartile_pairs
    ]
    return _build_model([f"{expr}[1]" for expr in quartiles], scatter, std_floors)


def _run_concentration_step(
    points: DataFrame,
    fits: DataFrame,
    std_floors: Sequence[float],
    support: float,
    scratch_dir: str,
) -> DataFrame:
    """Refit each model to the nearest ``support`` fraction of its group, recording the log_det decrease as ``gain``.

    Rows are grouped by ``fit`` rather than the join key so that Spark can split skewed join partitions.
    """
    distances_by_fit = with_distances(points, fits, len(std_floors)).groupBy("fit")
    radii = distances_by_fit.agg(
        F.percentile_approx("squared_distance", support).alias("radius")
    )
    fits_with_radius = materialize(
        fits.join(radii, "fit").withColumn("before", F.col("model.log_det")),
        scratch_dir,
    )
    support_by_fit = (
        with_distances(points, fits_with_radius, len(std_floors))
        .filter("squared_distance <= radius")
        .groupBy("fit")
    )
    refitted = support_by_fit.agg(
        _moment_model(std_floors, support).alias("model"),
        F.max("before").alias("before"),
    )
    return materialize(
        refitted.selectExpr(
            "fit.group", "fit", "model", "before - model.log_det AS gain"
        ),
        scratch_dir,
    )


def fit_mcd(
    points: DataFrame,
    std_floors: Sequence[float],
    scratch_dir: str,
    support: float = 0.6,
    min_points: int = 50,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``(group, model)`` for each group with at least ``min_points`` rows of ``(group, point)``.

    Two initial estimates, one from the medians and one from the sample moments, are refitted to the nearest
    ``support`` fraction of their group until a step lowers the log determinant by no more than ``tolerance``.
    The one with the lower determinant is then refitted to all its inliers. ``std_floors`` are standard
    deviations whose squares are added to the diagonal, keeping the matrix invertible for near-constant coordinates.

    Every step uses all points, through sums and quantile sketches (rank error 1e-4) partially aggregated per
    task, so one large group costs no more than many small ones. Models are materialized under ``scratch_dir``.
    """
    if not 0.5 <= support <= 1 or min(std_floors) <= 0 or tolerance <= 0:
        raise ValueError(
            "support must lie between 0.5 and 1, and floors and tolerance must be positive"
        )
    initial_models = F.array(_median_model(std_floors), _moment_model(std_floors))
    groups = (
        _expand_coordinates(points, len(std_floors))
        .groupBy("group")
        .agg(F.count("*").alias("size"), initial_models.alias("starts"))
    )
    fits = groups.filter(F.col("size") >= min_points).select(
        "group", F.posexplode("starts").alias("start", "model")
    )
    fits = fits.select("group", F.struct("group", "start").alias("fit"), "model")

    # Ignore the first step's gain: the initial determinants are not computed from a support subset.
    active_fits = all_fits = _run_concentration_step(
        points, materialize(fits, scratch_dir), std_floors, support, scratch_dir
    )
    while not active_fits.isEmpty():
        fits = _run_concentration_step(
            points, active_fits, std_floors, support, scratch_dir
        )
        active_fits = fits.filter(F.col("gain") > tolerance)
        all_fits = all_fits.union(fits)

    min_det_fit = F.min_by(
        F.struct("fit", "model"), F.struct("model.log_det", "fit")
    ).alias("lowest")
    best_fits = materialize(
        all_fits.groupBy("group").agg(min_det_fit).select("group", "lowest.*"),
        scratch_dir,
    )
    threshold = chi_square_quantile(REWEIGHTING_QUANTILE, len(std_floors))
    inliers = with_distances(points, best_fits, len(std_floors)).filter(
        F.col("squared_distance") <= threshold
    )
    reweighted = inliers.groupBy("fit").agg(
        _moment_model(std_floors, REWEIGHTING_QUANTILE).alias("model")
    )
    return materialize(reweighted.select("fit.group", "model"), scratch_dir)

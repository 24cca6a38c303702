"""Approximate Euclidean silhouette scores with guaranteed error bounds, without computing all pairwise distances.

Each group's rows are aggregated into grid cells, and distances are computed from each row to the cells. If a cell's
centroid is at distance d and its rows have variance v, their mean distance lies between d and sqrt(d^2 + v), which
bounds each row's score. The coarsest cells of the affected groups are split until every mean score is within tolerance.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    nanvl,
    percentile_approx,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quipuflow.functions.aggregates import is_constant, population_std
from quipuflow.functions.vectors import from_matrix, squared_distances, to_matrix
from quipuflow.operators.blocks import compare_in_blocks
from quipuflow.operators.joins import lookup_join
from quipuflow.staging import materialize, materialize_summary

# Initial number of cells per interquartile range at a group's median. Cells widen away from the median.
FIRST_RESOLUTION = 4.0
SPLIT_PARTS = 3
_DISTANCES_PER_BATCH = 50_000
_GROUP_KEYS = ["scope", "label"]


def silhouette_scores(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    per: str | None = None,
    group_error: float = 0.02,
    overall_error: float = 0.01,
) -> DataFrame:
    """Return the row count (`members`) and mean `silhouette` for each value of `label`.

    Each group mean is within `group_error` of the exact value, and the overall mean is within `overall_error`. `per`
    names an integer column that identifies independent clusterings. A clustering with a single label yields no rows.
    """
    axes = [col("point")[axis] for axis in range(len(features))]
    scope = (col(per) if per else lit(0)).cast("int").alias("scope")
    points_df = rows.select(
        scope,
        col(label).alias("label"),
        array(*features).cast("array<double>").alias("point"),
    )
    binned_df = materialize(
        _assign_initial_cells(points_df, axes).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    while True:
        cells_df = materialize(_aggregate_cells(binned_df, axes))
        bounds_df = materialize_summary(
            _compute_score_bounds(binned_df, cells_df), costly=True
        )
        groups_to_refine = materialize_summary(
            _find_groups_to_refine(bounds_df, group_error, overall_error)
        )
        if (
            groups_to_refine.isEmpty()
            or (
                coarse_df := materialize_summary(
                    _select_coarsest_cells(
                        lookup_join(cells_df, groups_to_refine, _GROUP_KEYS)
                    )
                )
            ).isEmpty()
        ):
            break
        binned_df = materialize(_split_cells(binned_df, coarse_df, len(axes)))
    keys = ([col("scope").alias(per)] if per else []) + [col("label").alias(label)]
    return bounds_df.groupBy(*keys).agg(
        F.sum("members").alias("members"),
        expr("sum(least + most) / 2 / sum(members) AS silhouette"),
    )


def _assign_initial_cells(points_df: DataFrame, axes: list[Column]) -> DataFrame:
    quartiles = [percentile_approx(axis, [0.25, 0.5, 0.75], 100) for axis in axes]
    grids_df = points_df.groupBy(_GROUP_KEYS).agg(
        array(*(q[1] for q in quartiles)).alias("median"),
        array_max(array(*(q[2] - q[0] for q in quartiles))).alias("unit"),
    )
    offsets = (
        try_divide(value - col("median")[axis], "unit")
        for axis, value in enumerate(axes)
    )
    cell_id = xxhash64(*(rint(asinh(offset) * FIRST_RESOLUTION) for offset in offsets))
    return lookup_join(points_df, materialize_summary(grids_df), _GROUP_KEYS).select(
        *points_df.columns, cell_id.alias("cell")
    )


def _aggregate_cells(binned_df: DataFrame, axes: list[Column]) -> DataFrame:
    return binned_df.groupBy(*_GROUP_KEYS, "cell").agg(
        count("*").alias("members"),
        array(
            *(
                when(is_constant(axis), F.min(axis)).otherwise(avg(axis))
                for axis in axes
            )
        ).alias("mean"),
        sum(population_std(axis) ** 2 for axis in axes).alias("variance"),
        array(*map(F.min, axes)).alias("low"),
        array(*map(F.max, axes)).alias("high"),
    )


def _compute_score_bounds(binned_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Return `members` and bounds on their total score (`least`, `most`) per group and `nearest` other group."""
    groups = cells_df.groupBy(_GROUP_KEYS).agg(
        collect_list(struct("members", "mean", "variance")).alias("cells")
    )
    label_type = binned_df.schema["label"].dataType.simpleString()
    distances_df = compare_in_blocks(
        groups,
        binned_df.drop("cell"),
        _compute_mean_distance_bounds,
        f"scope int, label {label_type}, row bigint, nearest {label_type}, inside array<double>, outside array<double>",
    )
    row_bounds_df = distances_df.groupBy(*_GROUP_KEYS, "row").agg(
        *(
            expr(f"min({name}[{bound}]) AS {name}_{bound}")
            for name in ("inside", "outside")
            for bound in (0, 1)
        ),
        expr("min_by(nearest, outside[0]) AS nearest"),
    )

    def sum_scores(intra_col: str, inter_col: str) -> Column:
        score = try_divide(
            col(inter_col) - col(intra_col), greatest(intra_col, inter_col)
        )
        # A row in a singleton group has no finite intra-group distance, so it scores 0.
        return F.sum(nanvl(coalesce(score, lit(0.0)), lit(0.0)))

    return (
        row_bounds_df.where("nearest IS NOT NULL")
        .groupBy(*_GROUP_KEYS, "nearest")
        .agg(
            count("*").alias("members"),
            sum_scores("inside_1", "outside_0").alias("least"),
            sum_scores("inside_0", "outside_1").alias("most"),
        )
    )


def _find_groups_to_refine(
    bounds_df: DataFrame, group_error: float, overall_error: float
) -> DataFrame:
    """Return the assigned and nearest groups of rows whose loose score bounds keep a mean out of tolerance."""

    def compute_excess(tolerance: float) -> Column:
        return expr(f"most - least - 2 * {tolerance} * members")

    group_window = Window.partitionBy(_GROUP_KEYS)
    scopes_df = bounds_df.groupBy("scope").agg(
        F.sum(compute_excess(overall_error)).alias("overall_excess")
    )
    excess_df = bounds_df.withColumn(
        "excess", F.sum(compute_excess(group_error)).over(group_window)
    ).join(scopes_df, "scope")
    imprecise_df = excess_df.where("excess > 0 OR overall_excess > 0").where(
        compute_excess(min(group_error, overall_error)) > 0
    )
    return imprecise_df.selectExpr(
        "scope", "explode(array(label, nearest)) AS label"
    ).distinct()


def _select_coarsest_cells(cells_df: DataFrame) -> DataFrame:
    spread_df = cells_df.where("low != high").withColumn(
        "blur", expr("members * sqrt(variance)")
    )
    with_avg_spread_df = spread_df.withColumn(
        "usual", avg("blur").over(Window.partitionBy(_GROUP_KEYS))
    )
    return with_avg_spread_df.where("blur >= usual / 2").select(
        *_GROUP_KEYS, "cell", "low", "high"
    )


def _split_cells(binned_df: DataFrame, coarse_df: DataFrame, width: int) -> DataFrame:
    bin_exprs = (
        f"if(point[{axis}] = high[{axis}], {SPLIT_PARTS - 1}, "
        f"floor({SPLIT_PARTS} * try_divide(point[{axis}] - low[{axis}], high[{axis}] - low[{axis}])))"
        for axis in range(width)
    )
    cell_id = expr(f"if(low IS NULL, cell, xxhash64(cell, {', '.join(bin_exprs)}))")
    return (
        lookup_join(binned_df, coarse_df, [*_GROUP_KEYS, "cell"], "left")
        .withColumn("cell", cell_id)
        .drop("low", "high")
    )


def _compute_distance_sum_bounds(
    points: np.ndarray, counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return lower and upper bounds on the sum of distances from each point to all rows in the given cells."""
    sums = np.empty((len(points), 2))
    batch_size = max(_DISTANCES_PER_BATCH // len(means), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(points), batch_size)
    ):
        sq_distances = squared_distances(points[batch], means)
        sums[batch, 0], sums[batch, 1] = (
            np.sqrt(sq_distances) @ counts,
            np.sqrt(sq_distances + variances) @ counts,
        )
    return sums


def _compute_mean_distance_bounds(groups: pa.Table, rows: pa.Table) -> pa.Table:
    """Bound each row's mean distance to its own group (`inside`) and to the `nearest` other group (`outside`).

    Bounds are infinite where the distance is undefined. The distance to a group's centroid is a lower bound on the
    mean distance to its rows, so groups too far away to be the nearest are pruned.
    """
    points = to_matrix(rows["point"])
    own_group = pc.index_in(rows["label"], groups["label"]).fill_null(-1).to_numpy()
    intra_bounds, inter_bounds = np.full((2, len(rows), 2), np.inf)
    nearest = np.full(len(rows), -1)
    for group, group_cells in enumerate(groups["cells"]):
        counts, means, variances = group_cells.values.flatten()
        cell_stats = counts, means, _ = (
            counts.to_numpy().astype(np.float64),
            to_matrix(means),
            variances.to_numpy(),
        )
        size = counts.sum()
        if size > 1:
            intra_bounds[own_group == group] = _compute_distance_sum_bounds(
                points[own_group == group], *cell_stats
            ) / (size - 1)
        centroid_distances = np.sqrt(
            squared_distances((counts @ means / size)[None], points)[0]
        )
        candidates = np.flatnonzero(
            (own_group != group) & ~(centroid_distances > inter_bounds[:, 1])
        )
        candidate_bounds = (
            _compute_distance_sum_bounds(points[candidates], *cell_stats) / size
        )
        nearest[candidates[~(candidate_bounds[:, 0] > inter_bounds[candidates, 0])]] = (
            group
        )
        inter_bounds[candidates] = np.fmin(inter_bounds[candidates], candidate_bounds)
    return (
        rows.select([*_GROUP_KEYS, "row"])
        .append_column(
            "nearest", groups["label"].take(pa.array(nearest, mask=nearest < 0))
        )
        .append_column("inside", from_matrix(intra_bounds))
        .append_column("outside", from_matrix(inter_bounds))
    )

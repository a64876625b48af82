"""Exact median of the amounts within each point's tolerance band.

Medians are not mergeable but histograms are, so a histogram is built for each point's band. For
large inputs, the bins are ranges of amounts, and only ranges containing a median rank are expanded
into per-amount counts. If their cardinality is still too high to expand for every point, they are
refined over several levels until each median rank falls in a single-amount bin.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, expr, shiftright

from evenkeel.functions.columns import sql_expressions
from evenkeel.operators.aggregates import value_counts
from evenkeel.operators.band import band_aggregate, band_prefilter
from evenkeel.operators.cogroup import cogroup, union_by_name
from evenkeel.operators.quantiles import contains_median_rank, ranked_median, with_ranks
from evenkeel.operators.slices import Slices
from evenkeel.sizing import is_small_cross_join, hot_key_rows
from evenkeel.workspace import materialize, materialize_if_needed

_BITS_PER_STEP = 6
# Row budget for the full histograms of one key's points, as a multiple of the hot key threshold.
_HOT_KEY_BUDGET = 50
# Log-scale ranges can be defined without scanning the data. Their width affects only performance.
_RANGES_PER_DOUBLING = 32
# Makes the logarithm of the smallest double positive, so that ranges stay ordered across signs.
_EXPONENT_BIAS = 1075


def band_distribution(
    points: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    tolerance: float,
    amount: str,
) -> DataFrame:
    """Compute ``n``, ``low``, ``median``, ``mean`` and ``high`` of ``amount`` for each point.

    The statistics cover the ``rows`` that match the point's keys and have a ``value`` within the
    tolerance. ``points`` must be distinct, and unmatched points are kept with ``n`` set to 0.
    A large ``rows`` input is read twice and must be deterministic.
    """
    point_cols = [*keys, value]
    points = materialize_if_needed(points, "band-points")
    # Adding zero normalizes -0.0 to 0.0.
    amounts = rows.selectExpr(*point_cols, f"double(`{amount}`) + 0D AS _bin")
    if is_small_cross_join(points, rows):
        exact_bins = _as_bins(value_counts(amounts, [*point_cols, "_bin"]))
        histogram = band_aggregate(
            points, exact_bins, keys, value, tolerance, _merge_bins
        )
    else:
        histogram = _refine_median_histograms(points, amounts, keys, value, tolerance)

    return cogroup(
        [with_ranks(histogram, point_cols, ["low"], weight="n"), points], point_cols
    ).agg(
        *sql_expressions("coalesce(sum(n), 0) AS n", "min(low) AS low"),
        ranked_median("low").alias("median"),
        *sql_expressions("sum(total) / sum(n) AS mean", "max(high) AS high"),
    )


def _refine_median_histograms(
    points: DataFrame,
    amounts: DataFrame,
    keys: Sequence[str],
    value: str,
    tolerance: float,
) -> DataFrame:
    """Build per-point histograms with exact bins at the median ranks and coarse bins elsewhere."""
    point_cols = [*keys, value]
    range_keys = [*keys, "_range"]
    amounts = _with_range(amounts)
    candidates = band_prefilter(amounts, points, keys, value, tolerance)
    ranges = _as_bins(candidates.selectExpr("*", "1L AS n")).withColumn(
        "_bin", col("_range")
    )
    coarse = band_aggregate(
        points, _merge_bins(ranges, point_cols), keys, value, tolerance, _merge_bins
    )
    resolved, unresolved = _split_unresolved_bins(
        coarse.withColumn("_range", col("_bin")), point_cols
    )

    median_candidates = band_prefilter(
        amounts, unresolved, range_keys, value, tolerance
    )
    counts = value_counts(median_candidates, [*point_cols, "_bin"])
    exact_bins = materialize(_as_bins(_with_range(counts)), "amount-counts")
    top_level, *finer_levels = _build_bin_hierarchy(
        exact_bins, points, range_keys, value
    )

    refined = band_aggregate(
        unresolved, top_level, range_keys, value, tolerance, _merge_bins
    )
    for level in finer_levels:
        resolved, unresolved = _split_unresolved_bins(
            union_by_name([resolved, refined]), point_cols
        )
        join_keys = [*range_keys, "_parent"]
        refined = band_aggregate(
            unresolved, level, join_keys, value, tolerance, _merge_bins
        ).drop("_parent")
    return union_by_name([resolved, refined])


def _split_unresolved_bins(
    histogram: DataFrame, point_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the resolved bins and, as ``_parent``, the median bins that need further refinement."""
    is_unresolved = contains_median_rank() & expr("(low < high) IS TRUE")
    flagged = with_ranks(histogram, point_cols, ["low"], weight="n").withColumn(
        "_is_open", is_unresolved
    )
    flagged = materialize(
        flagged.select(*histogram.columns, "_is_open"), "band-histograms"
    )
    resolved = flagged.filter("NOT _is_open").drop("_is_open")
    return resolved, flagged.filter("_is_open").selectExpr(
        *point_cols, "_range", "_bin AS _parent"
    )


def _build_bin_hierarchy(
    exact_bins: DataFrame, points: DataFrame, keys: Sequence[str], value: str
) -> list[DataFrame]:
    """Build bin levels from coarse to exact; levels after the first include each bin's ``_parent``."""
    cardinalities = union_by_name([exact_bins, points]).agg(
        *map(approx_count_distinct, [value, "_bin"])
    )
    n_values, n_amounts = cardinalities.first()
    if n_values * n_amounts <= _HOT_KEY_BUDGET * hot_key_rows(exact_bins.sparkSession):
        return [exact_bins]

    slices = Slices.fit(exact_bins, [], ["_bin"], 2 + (n_amounts >> _BITS_PER_STEP), 10)
    sliced = materialize(slices.assign(exact_bins).drop("_key"), "amount-counts")
    levels, group = [], [*keys, value]
    for shift in reversed(range(0, (slices.count - 1).bit_length(), _BITS_PER_STEP)):
        coarse_bin = shiftright("_slice", shift).cast("double")
        levels.append(_merge_bins(sliced.withColumn("_bin", coarse_bin), group))
        sliced = sliced.withColumn("_parent", coarse_bin)
        group = [*keys, value, "_parent"]
    return [*levels, sliced]


def _with_range(amounts: DataFrame) -> DataFrame:
    """Add ``_range``, a log-scale bucket that is monotonically non-decreasing in the amount."""
    magnitude_sql = (
        f"rint((log2(abs(_bin)) + {_EXPONENT_BIAS}) * {_RANGES_PER_DOUBLING})"
    )
    return amounts.selectExpr(
        "*", f"if(_bin = 0, 0D, signum(_bin) * {magnitude_sql}) AS _range"
    )


def _as_bins(counts: DataFrame) -> DataFrame:
    return counts.selectExpr("*", "n * _bin AS total", "_bin AS low", "_bin AS high")


def _merge_bins(bins: DataFrame, group: Sequence[str]) -> DataFrame:
    return bins.groupBy(*group, "_bin").agg(
        *sql_expressions(
            "sum(n) AS n", "sum(total) AS total", "min(low) AS low", "max(high) AS high"
        )
    )

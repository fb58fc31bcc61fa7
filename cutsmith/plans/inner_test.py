"""Compare trained working points on the fit and held-out test subsets of the train split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cutsmith.functions.sql import (
    double_array,
    explode_strings,
    is_in,
    aliased_columns,
    quote,
    string_array,
)
from cutsmith.operators.columns import clip_negatives, with_columns
from cutsmith.operators.scoring import score_candidates
from cutsmith.operators.selection import BACKGROUND, SIGNAL
from cutsmith.operators.shape_distance import ks_distances
from cutsmith.plans.training import train_rows_with_roles
from cutsmith.runtime import cached, collect_bounded, materialize_summary
from cutsmith.settings import Settings
from cutsmith.sources.tables import read_table, write_table

INNER_TEST = "inner_test"
_SCHEMA = """
    region string, tag string, wp string, variable string, cls string, threshold double, reached boolean,
    n_fit bigint, n_test bigint, eff_fit double, eff_test double, ks double"""
_POINT_KEY = ["region", "tag", "wp"]
_ROLES = ("fit", "test")


def write_inner_test(
    prepared_df: DataFrame,
    trained_cuts: DataFrame,
    cut_variables: DataFrame,
    settings: Settings,
    folder: str,
) -> DataFrame:
    """Write and return a report with one row per trained cut and class, partitioned by region and tag.

    Each row has the fit and test row counts, the full working point's efficiency on each set, and ``ks``, the
    Kolmogorov-Smirnov distance between the variable's fit and test distributions before cuts. Different efficiencies
    despite matching distributions indicate overfitting. Negative weights are clipped to 0, as are negative values if
    training clips them.
    """
    variables = sorted(
        name
        for (name,) in collect_bounded(
            trained_cuts.select("variable").distinct(), "cut variables"
        )
    )
    train_df = train_rows_with_roles(
        prepared_df.filter(is_in("region", settings.regions)), settings
    )
    clipped_df = clip_negatives(
        train_df, ["weight", *(variables if settings.non_negative else ())]
    )
    with cached(
        clipped_df.select("region", "cls", "role", "weight", *map(quote, variables))
    ) as df:
        exploded_df = df.selectExpr(
            "*", f"posexplode({double_array(variables)}) AS (variable_no, value)"
        )
        distances = ks_distances(
            exploded_df, ["region", "cls", "variable_no"], "role = 'fit'"
        )
        distances = with_columns(
            distances, variable=f"{string_array(variables)}[variable_no]"
        )
        report = trained_cuts.join(
            _efficiencies(df, trained_cuts, cut_variables), _POINT_KEY
        )
        report = report.join(distances, ["region", "cls", "variable"], "left").select(
            StructType.fromDDL(_SCHEMA).names
        )
        return write_table(report, f"{folder}/{INNER_TEST}", _POINT_KEY[:2])


def read_inner_test(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report written by ``write_inner_test``."""
    return read_table(
        spark, f"{folder}/{INNER_TEST}", StructType.fromDDL(_SCHEMA), _POINT_KEY[:2]
    )


def _efficiencies(
    train_df: DataFrame, trained_cuts: DataFrame, cut_variables: DataFrame
) -> DataFrame:
    """Compute row counts and efficiencies per working point and class.

    Each (role, region) pair is scored as a separate region.
    """
    cuts_agg = aliased_columns(
        cuts="collect_list(struct(variable, direction, threshold))"
    )
    points = (
        trained_cuts.join(cut_variables, ["tag", "variable"])
        .groupBy(*_POINT_KEY)
        .agg(*cuts_agg)
    )
    points = with_columns(points, role=explode_strings(_ROLES))
    points = materialize_summary(
        with_columns(points, candidate_id="monotonically_increasing_id()")
    )
    scores = score_candidates(
        *(
            with_columns(df, region="concat(role, ':', region)")
            for df in (train_df, points)
        )
    )

    stack_expr = f"stack(2, '{SIGNAL}', n_signal_used, eff_s, '{BACKGROUND}', n_background_used, eff_b) AS (cls, n, eff)"
    class_scores = points.join(
        scores.selectExpr("candidate_id", stack_expr), "candidate_id"
    )
    role_aggs = {
        f"{col}_{role}": f"max({col}) FILTER (WHERE role = '{role}')"
        for col in ("n", "eff")
        for role in _ROLES
    }
    return class_scores.groupBy(*_POINT_KEY, "cls").agg(*aliased_columns(**role_aggs))

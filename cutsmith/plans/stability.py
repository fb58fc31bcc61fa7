"""Check that a fitted model is stable across subsets of the data, such as individual input files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cutsmith.functions.numeric import safe_divide
from cutsmith.functions.sql import aliased_columns
from cutsmith.operators.fitting import Model, fit_model
from cutsmith.runtime import cached, run_concurrently
from cutsmith.settings import Settings
from cutsmith.sources.tables import write_table


def fit_stability(
    points: DataFrame,
    keys: Sequence[str],
    formula: str,
    settings: Settings,
    folder: str,
) -> DataFrame:
    """Fit a formula to the (x, y) points grouped by ``keys``, both overall and per ``settings.stability_groups``.

    A fit requires more distinct x values than parameters. For each parameter, e.g. ``a1``, the result contains its
    value, its error ``a1_err``, the overall fit's value ``a1_all`` and ``a1_pull = (a1 - a1_all) / a1_err``. Values
    from unconverged fits are null. Results are written to ``<folder>/fits``, partitioned by the first grouping column.
    Skipped and unconverged fits are reported as CSV in ``<folder>/failures``.
    """
    parameters = Model.from_formula(formula).parameters
    subset_keys = [*settings.stability_groups, *keys]

    def fit(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return fit_model(
            df,
            group_keys,
            formula,
            len(parameters) + 1,
            settings.max_fit_evaluations,
            keep_skipped=True,
        )

    with cached(points.select(*subset_keys, "x", "y")) as df:
        fits = run_concurrently(
            df.sparkSession,
            {"own": lambda: fit(df, subset_keys), "all": lambda: fit(df, keys)},
        )
    failed_df = (
        fits["own"]
        .unionByName(fits["all"], allowMissingColumns=True)
        .filter("NOT converged")
    )
    reason = "IF(n_steps = 0, 'too few distinct x', 'not converged') AS reason"
    failed_df.selectExpr(*subset_keys, "n", "n_steps", reason).write.csv(
        f"{folder}/failures", header=True, escape='"'
    )

    def mask_unconverged(*names: str, suffix: str = "") -> list:
        return aliased_columns(
            **{name + suffix: f"IF(converged, {name}, NULL)" for name in names}
        )

    fit_columns = mask_unconverged(
        *parameters, *(f"{name}_err" for name in parameters), "sse"
    )
    subset_df = (
        fits["own"]
        .filter("n_steps > 0")
        .select(*subset_keys, "n", "n_steps", "converged", *fit_columns)
    )
    joined_df = subset_df.join(
        fits["all"].select(*keys, *mask_unconverged(*parameters, suffix="_all")),
        list(keys),
        "left",
    )
    pulls = aliased_columns(
        **{
            f"{name}_pull": safe_divide(f"{name} - {name}_all", f"{name}_err")
            for name in parameters
        }
    )
    return write_table(
        joined_df.select("*", *pulls).hint("rebalance", subset_keys[0]),
        f"{folder}/fits",
        subset_keys[:1],
    )

"""Compute per-column summary statistics for a flat dataset in a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from cutsmith.functions.numeric import nan_to_null
from cutsmith.functions.sql import array, aliased_columns, quote, text


def describe_columns(df: DataFrame, order_by: str = "row_id") -> DataFrame:
    """Return each column's position, type, row and missing counts, plus the min, max and first value if numeric.

    The first value comes from the row that minimises the SQL expression ``order_by``.
    """
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    value_exprs = {
        name: nan_to_null(quote(name)) if name in numeric_cols else "double(NULL)"
        for name in df.columns
    }
    summaries = (
        f"""struct({text(name)} AS column_name, {text(dtype)} AS data_type, count(*) AS n_rows,
            count(*) - count({value_exprs[name] if name in numeric_cols else quote(name)}) AS n_missing,
            min({value_exprs[name]}) AS min_value, max({value_exprs[name]}) AS max_value)"""
        for name, dtype in df.dtypes
    )
    stats_df = df.agg(
        *aliased_columns(
            summaries=array(summaries),
            first_row=f"min_by({array(value_exprs.values())}, {order_by})",
        )
    )
    return stats_df.selectExpr(
        "first_row", "posexplode(summaries) AS (column_no, own)"
    ).selectExpr(
        "own.column_name",
        "column_no",
        *(
            f"own.{name}"
            for name in ("data_type", "n_rows", "n_missing", "min_value", "max_value")
        ),
        "get(first_row, column_no) AS first_value",
    )

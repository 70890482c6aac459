"""Pieces of reference SQL text (DuckDB dialect) used by the tests."""


def rounded_ratio_sql(
    num: str, den: str, num_scale: int = 0, out_scale: int = 2, out_type: str = "DECIMAL(12,2)", den_scale: int = 0
) -> str:
    """``num / den`` rounded half away from zero to ``out_scale`` decimals,
    computed in integers so no floating-point step can move a half.
    ``num`` and ``den`` are decimals with ``num_scale`` and ``den_scale``
    decimals; NULL when ``den`` is 0 or NULL."""
    n = f"(CAST(round(({num}) * {10 ** num_scale}) AS HUGEINT) * {10 ** (den_scale + out_scale)})"
    d = f"(CAST(round(({den}) * {10 ** den_scale}) AS HUGEINT) * {10 ** num_scale})"
    unit = "1" if out_scale == 0 else "0." + "0" * (out_scale - 1) + "1"
    return (
        f"CAST(CAST(sign({n}) * ((2 * abs({n}) + {d}) // NULLIF(2 * {d}, 0)) AS DECIMAL(38,0)) * {unit} AS {out_type})"
    )


def rounded_mean_sql(col: str, scale: int, out_scale: int = 2, out_type: str = "DECIMAL(12,2)") -> str:
    """Exact mean of the non-NULL values of ``col``, rounded half away from zero."""
    return rounded_ratio_sql(f"sum({col})", f"count({col})", scale, out_scale, out_type)

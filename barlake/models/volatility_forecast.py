"""Per-sector regression of the next ten bars' volatility on current short- and long-window volatility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.windows import lead_by_symbol
from barlake.operators.rolling import MIN_VOLATILITY
from barlake.operators.sectors import with_sector

HORIZON = 10

# The two regressors are treated as collinear when one minus their squared correlation falls below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_by_sector(
    rolling: DataFrame, metadata: DataFrame, min_examples: int = 100
) -> DataFrame:
    """Fit OLS of ln(future vol_10d) on ln(vol_10d) and ln(vol_20d); estimates are null without a unique solution.

    Each sector's means and covariances are computed in a distributed aggregation, and the two normal
    equations are solved in closed form. Stale quotes are excluded, as their log volatilities would dominate.
    """
    examples = (
        rolling.withColumn("target", lead_by_symbol("vol_10d", HORIZON))
        .where(
            " AND ".join(
                f"{name} > {MIN_VOLATILITY}"
                for name in ("vol_10d", "vol_20d", "target")
            )
        )
        .selectExpr("symbol", "ln(vol_10d) AS a", "ln(vol_20d) AS b", "ln(target) AS y")
    )
    moments = (
        with_sector(examples, metadata)
        .groupBy("sector")
        .agg(
            F.expr("count(*) AS n_examples"),
            F.expr("min(a) < max(a) AND min(b) < max(b) AS both_vary"),
            *(F.avg(name).alias(f"mean_{name}") for name in "aby"),
            *(
                F.covar_pop(*pair).alias(f"cov_{pair}")
                for pair in ("aa", "ab", "bb", "ay", "by", "yy")
            ),
        )
        .where(F.col("n_examples") >= min_examples)
    )
    determinant = "cov_aa * cov_bb - cov_ab * cov_ab"
    has_unique_solution = (
        f"both_vary AND {determinant} > {_COLLINEARITY_TOLERANCE} * cov_aa * cov_bb"
    )
    coefficients = moments.withColumn(
        "determinant", F.expr(f"IF({has_unique_solution}, {determinant}, NULL)")
    ).withColumns(
        {
            "coef_10d": F.expr("(cov_ay * cov_bb - cov_by * cov_ab) / determinant"),
            "coef_20d": F.expr("(cov_by * cov_aa - cov_ay * cov_ab) / determinant"),
        }
    )
    return coefficients.selectExpr(
        "sector",
        "n_examples",
        "mean_y - coef_10d * mean_a - coef_20d * mean_b AS intercept",
        "coef_10d",
        "coef_20d",
        "sqrt(abs(cov_yy - coef_10d * cov_ay - coef_20d * cov_by)) AS rmse",
    )

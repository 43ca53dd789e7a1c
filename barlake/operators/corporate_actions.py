"""Apply the vendor's corporate actions: splits, dividends and symbol changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators.graphs import resolve_chains
from barlake.operators.landings import BAR_KEY, latest_per_key


def with_adjustments(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the symbol's ``adjustments``: its price and split factors by ex-date, for ``factor_between``.

    Actions are deduplicated and their factors multiplied per date first, so the array has at most one
    entry per date and the join does not fan out.
    """
    daily_factors = (
        actions.where(
            "kind IN ('split', 'dividend') AND ex_date IS NOT NULL AND price_factor > 0"
        )
        .select("symbol", "ex_date", "kind", "price_factor")
        .distinct()
        .groupBy("symbol", "ex_date")
        .agg(
            F.product("price_factor").alias("price_factor"),
            F.product(F.expr("IF(kind = 'split', price_factor, 1)")).alias(
                "split_factor"
            ),
        )
    )
    adjustments = daily_factors.groupBy("symbol").agg(
        F.expr(
            "sort_array(collect_list(struct(ex_date, price_factor, split_factor))) AS adjustments"
        )
    )
    return bars.join(adjustments, "symbol", "left")


def factor_between(factor: str, after: str, until: str | None = None) -> Column:
    """Return the product of ``factor`` over the ``adjustments`` dated in (``after``, ``until``], or 1 if none."""
    condition = f"notice.ex_date > {after}" + (
        f" AND notice.ex_date <= {until}" if until else ""
    )
    merge_expr = f"IF({condition}, product * notice.{factor}, product)"
    return F.expr(
        f"coalesce(aggregate(adjustments, 1D, (product, notice) -> {merge_expr}), 1D)"
    )


def adjust_prices(
    bars: DataFrame, actions: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Back-adjust each bar for all later splits and dividends, so that prices are comparable over time.

    ``passthrough_columns`` names additional columns of ``bars`` to include in the output.
    """
    factors = {
        "factor": factor_between("price_factor", after="trade_date"),
        "split_factor": factor_between("split_factor", after="trade_date"),
    }
    prices = (
        f"{name} * factor AS adj_{name}" for name in ("open", "high", "low", "close")
    )
    return (
        with_adjustments(bars, actions)
        .withColumns(factors)
        .selectExpr(
            "symbol",
            "trade_date",
            *passthrough_columns,
            "factor",
            *prices,
            "try_divide(volume, split_factor) AS adj_volume",
        )
    )


def _filter_renames(actions: DataFrame) -> DataFrame:
    return actions.where(
        "kind = 'rename' AND ex_date IS NOT NULL AND new_symbol <> symbol"
    )


def _resolve_rename_chains(actions: DataFrame) -> DataFrame:
    """Return each renamed symbol's final ``target`` and the ``hops`` to it, using the latest rename per symbol."""
    latest_renames = latest_per_key(
        _filter_renames(actions), ["symbol"], ["ex_date", "action_id"]
    )
    chains = resolve_chains(
        latest_renames.selectExpr("symbol AS node", "new_symbol AS target")
    )
    return chains.selectExpr("node AS symbol", "target", "hops", "true AS renamed")


def build_company_prices(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Build one adjusted history per company under its current symbol, keeping the original in ``listed_as``.

    Actions under any of its symbols adjust the whole history. Bars on the same date are deduplicated by keeping
    the newest symbol, then the one that sorts last. A symbol whose renames lead to a cycle remains its own company.
    """
    chains = _resolve_rename_chains(actions)
    symbol_columns = {
        "listed_as": F.col("symbol"),
        "symbol": F.coalesce("target", "symbol"),
        "newness": -F.zeroifnull("hops"),
    }
    resolved_bars, resolved_actions = (
        df.join(chains, "symbol", "left").withColumns(symbol_columns)
        for df in (bars, actions)
    )
    deduplicated = latest_per_key(
        resolved_bars, ["symbol", "trade_date"], ["newness", "listed_as"]
    )
    return adjust_prices(deduplicated, resolved_actions, "listed_as")


def resolve_renames(landings: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each symbol's current name, the number of renames to reach it, and its combined history's day count.

    All three are null when the renames lead to a cycle.
    """
    renames = _filter_renames(actions)
    chains = _resolve_rename_chains(actions)

    # Symbols in cycles keep their own names as keys, so that they are not all grouped under a null key.
    def with_company(df: DataFrame) -> DataFrame:
        return df.join(chains, "symbol", "left").withColumn(
            "company", F.coalesce("target", "symbol")
        )

    bar_keys = landings.select(*BAR_KEY).distinct()
    day_counts = (
        with_company(bar_keys)
        .groupBy("company")
        .agg(F.expr("count(DISTINCT run_date) AS days"))
    )
    symbols = (
        landings.select("symbol")
        .union(renames.selectExpr("explode(array(symbol, new_symbol))"))
        .distinct()
    )
    return (
        with_company(symbols)
        .join(day_counts, "company", "left")
        .withColumn("final_symbol", F.expr("IF(renamed, target, symbol)"))
        .selectExpr(
            "symbol",
            "final_symbol",
            "IF(renamed, hops, 0) AS hops",
            "IF(final_symbol IS NULL, NULL, coalesce(days, 0)) AS history_days",
        )
    )

"""Ledger aggregations over the account hierarchy, where a parent code is a prefix of its children.

Parents and children are resolved by sorting or prefix lookups, never by pairwise comparison.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.core.columns import filter_no_pushdown
from quarterbook.core.grouping import aggregate_expanded, repartition_for_grouping
from quarterbook.core.joins import lookup_join, split_hot_keys
from quarterbook.core.storage import materialize
from quarterbook.functions.money import safe_divide, sum_where
from quarterbook.functions.text import is_all_digits
from quarterbook.operators.ledger import (
    filter_account_prefix,
    is_expense,
    parse_amounts,
    filter_attributable_lines,
    source_periods,
)
from quarterbook.operators.restatements import QUARTER_KEY, get_latest_filing_archives
from quarterbook.schemas import TOTAL_TYPE

FILING_KEY = ("archive_name", "arquivo_origem", "reg_ans")
REVENUE_ACCOUNT_PREFIX = "3"
ROLLUP_LEVELS = 3

# The sort-based parent lookup needs one window column per code length, so deeper charts use a join.
MAX_SORTED_LEVELS = 16

# 2^14 registers per sketch: a standard error of 0.8 percent in at most 16 KB.
HLL_PRECISION = 14

_SUM_COLUMNS = ("line_count", "balance", "gross")


def _aggregate_balances(
    ledger: DataFrame, filing_key: Sequence[str] = FILING_KEY
) -> DataFrame:
    """Aggregate line counts and amounts by ``filing_key`` and digits-only account ``code``.

    The result is materialized so that multi-pass downstream steps scan the ledger only once.
    A filing has few lines per code, so lines are repartitioned into small tasks before aggregation.
    """
    code = F.col("cd_conta_contabil")
    amount = F.col("amount")
    lines = parse_amounts(
        ledger.filter(F.col("reg_ans").isNotNull() & is_all_digits(code))
    )
    group_cols = [*filing_key, "code"]
    return materialize(
        repartition_for_grouping(lines.withColumn("code", code), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("line_count"),
            sum_where(amount).alias("balance"),
            sum_where(amount, amount > 0).alias("gross"),
        )
    )


def _collect_parent_lengths(balances: DataFrame) -> list[int]:
    """Collect the few possible parent code lengths: every distinct length except the longest."""
    lengths = balances.select(F.length("code")).distinct().collect()
    return sorted(length for (length,) in lengths)[:-1] or [1]


def _find_parents_by_sort(balances: DataFrame, lengths: list[int]) -> DataFrame:
    """Find each code's ``parent`` in one shuffle. Each filing must fit in a single task.

    In sorted order, the only candidate of each length is the last preceding code of that length.
    """
    code = F.col("code")
    window = (
        Window.partitionBy(*FILING_KEY)
        .orderBy(code)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = {
        f"last_{length}": F.last(
            F.when(F.length(code) == length, F.struct(code, "balance")), True
        )
        for length in reversed(lengths)
    }
    parent = F.coalesce(
        *(
            F.when(code.startswith(F.col(f"{name}.code")), F.col(name))
            for name in candidates
        )
    )
    with_candidates = balances.withColumns(
        {name: expr.over(window) for name, expr in candidates.items()}
    )
    return with_candidates.select(*FILING_KEY, "balance", parent.alias("parent"))


def _find_parents_by_join(balances: DataFrame, lengths: list[int]) -> DataFrame:
    """Find each code's ``parent`` by joining on its prefixes. Works for filings of any size."""
    candidates = (
        balances.withColumn("size", F.explode(F.lit(lengths)))
        .filter(F.col("size") < F.length("code"))
        .withColumn("stem", F.left("code", "size"))
    )
    accounts = balances.selectExpr(
        *FILING_KEY, "code as stem", "struct(code, balance) as account"
    )
    return (
        lookup_join(
            candidates, accounts, [*FILING_KEY, "stem"], "inner", spread_by=["code"]
        )
        .groupBy(*FILING_KEY, "code", "balance")
        .agg(F.max_by("account", "size").alias("parent"))
        .drop("code")
    )


def parent_account_check(ledger: DataFrame) -> DataFrame:
    """Return parent accounts whose balance is not the sum of their direct children in the filing."""

    def find_mismatches(
        filings: DataFrame, find_parents: Callable[..., DataFrame]
    ) -> DataFrame:
        parent_cols = F.expr("parent.code as cd_conta_contabil"), F.expr(
            "parent.balance as reported"
        )
        return (
            find_parents(filings, lengths)
            .filter("parent is not null")
            .groupBy(*FILING_KEY, *parent_cols)
            .agg(
                sum_where("balance").alias("children_total"),
                F.count("*").alias("child_count"),
            )
            .filter("reported != children_total")
        )

    balances = _aggregate_balances(ledger)
    lengths = _collect_parent_lengths(balances)
    if len(lengths) > MAX_SORTED_LEVELS:
        return find_mismatches(balances, _find_parents_by_join)
    regular_df, hot_df = split_hot_keys(balances, FILING_KEY)
    mismatches = find_mismatches(regular_df, _find_parents_by_sort)
    return (
        mismatches
        if hot_df is None
        else mismatches.union(find_mismatches(hot_df, _find_parents_by_join))
    )


def _with_leaf_flag(
    balances: DataFrame, filing_key: Sequence[str] = FILING_KEY
) -> DataFrame:
    """Return the ``_aggregate_balances`` totals of each ``account`` with an ``is_leaf`` flag.

    Each code is exploded into its prefixes, so a single aggregation finds the codes that have
    no descendants in their filing.
    """
    prefix_length = F.col("size")
    is_full_code = F.col("size") == F.length("code")
    prefix_lengths = F.array_union(
        F.lit(_collect_parent_lengths(balances)), F.array(F.length("code"))
    )
    account_totals = (
        F.max(F.when(is_full_code, F.col(name))).alias(name) for name in _SUM_COLUMNS
    )
    is_leaf = F.bool_and(is_full_code).alias("is_leaf")

    def explode_prefixes(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("size", F.explode(prefix_lengths))
            .filter(prefix_length <= F.length("code"))
            .withColumn("account", F.left("code", prefix_length))
        )

    accounts = aggregate_expanded(
        balances, filing_key, explode_prefixes, ["account"], *account_totals, is_leaf
    )
    return accounts.filter(F.col("line_count") > 0)


def aggregate_expense_accounts(ledger: DataFrame) -> DataFrame:
    """Aggregate line counts and amounts per filing and expense account, flagging leaf accounts."""
    return _with_leaf_flag(_aggregate_balances(filter_account_prefix(ledger)))


def expense_to_revenue(ledger: DataFrame) -> DataFrame:
    """Compare leaf-account expenses to revenue in the latest filing per registration and quarter."""
    lines = ledger.filter(
        is_expense() | F.col("cd_conta_contabil").startswith(REVENUE_ACCOUNT_PREFIX)
    )
    filing_key = [*QUARTER_KEY, "archive_name"]
    balances = _aggregate_balances(source_periods(lines), filing_key)
    is_revenue = F.col("account").startswith(REVENUE_ACCOUNT_PREFIX)
    revenue = F.col("revenue")
    expenses = F.col("expenses")
    return (
        _with_leaf_flag(balances, filing_key)
        .filter("is_leaf")
        .groupBy(*filing_key)
        .agg(
            sum_where("balance", is_revenue).alias("revenue"),
            sum_where("balance", ~is_revenue).alias("expenses"),
        )
        .join(get_latest_filing_archives(ledger), filing_key, "semi")
        .select(
            *QUARTER_KEY,
            revenue,
            expenses,
            (revenue - expenses).cast(TOTAL_TYPE).alias("surplus"),
            safe_divide(expenses, revenue).alias("expense_ratio"),
        )
    )


def account_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up expenses by period and account prefix, for leaf accounts and for all lines."""
    is_leaf = F.col("is_leaf")
    file_totals = (
        aggregate_expense_accounts(ledger)
        .groupBy(
            "arquivo_origem", F.left("account", F.lit(ROLLUP_LEVELS)).alias("stem")
        )
        .agg(
            F.sum(F.when(is_leaf, F.col("line_count")).otherwise(0)).alias(
                "leaf_count"
            ),
            sum_where("balance", is_leaf).alias("leaf_total"),
            sum_where("balance").alias("plain_total"),
        )
    )
    return (
        source_periods(file_totals)
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.length("stem"))))
        .groupBy("ano", "trimestre", F.left("stem", "size").alias("account_prefix"))
        .agg(
            F.sum("leaf_count").alias("leaf_count"),
            sum_where("leaf_total").alias("leaf_total"),
            sum_where("plain_total").alias("plain_total"),
        )
    )


def net_of_reversals(ledger: DataFrame) -> DataFrame:
    """Sum expenses per registration and period, gross and net of reversals (negative amounts)."""
    amount = F.col("amount")
    nonzero_lines = filter_no_pushdown(
        parse_amounts(filter_account_prefix(ledger)), amount != 0
    )
    return (
        source_periods(nonzero_lines)
        .groupBy("reg_ans", "ano", "trimestre")
        .agg(
            sum_where(amount, amount > 0).alias("gross_total"),
            sum_where(-amount, amount < 0).alias("reversal_total"),
            F.count_if(amount < 0).alias("reversal_count"),
            sum_where(amount).alias("net_total"),
        )
        .withColumn(
            "reversal_share", safe_divide(F.col("reversal_total"), F.col("gross_total"))
        )
    )


def build_operator_sketches(ledger: DataFrame) -> DataFrame:
    """Build a line count and a HyperLogLog sketch of registrations per expense group and quarter."""
    # The sketch ignores empty strings, so hash the values to have them counted.
    operator_sketch = F.hll_sketch_agg(F.xxhash64("reg_ans"), HLL_PRECISION)
    return (
        filter_no_pushdown(
            filter_attributable_lines(filter_account_prefix(ledger)),
            F.col("amount") != 0,
        )
        .groupBy(
            F.left("cd_conta_contabil", F.lit(2)).alias("account_group"),
            "ano",
            "trimestre",
        )
        .agg(F.count("*").alias("line_count"), operator_sketch.alias("operators"))
    )


def estimate_active_operators(sketches: DataFrame) -> DataFrame:
    """Estimate distinct operators per quarter, year and overall from ``build_operator_sketches``."""
    group_cols = ["account_group", "ano", "trimestre"]
    return sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("operators")).alias("operator_estimate"),
    )

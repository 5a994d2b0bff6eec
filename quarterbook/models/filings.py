"""Score filings for anomalies in size, account mix and reversals.

Each filing is compared with a baseline built from its operator's filings or, if there are too few,
from those of its business category. The typical deviation from the baseline is estimated with
quantiles, so outliers do not distort the scale they are scored on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import dedup_keep_first, add_row_number
from quarterbook.core.storage import checkpoint, materialize
from quarterbook.functions.money import safe_divide, sum_where
from quarterbook.models.features import account_group, values_by_group
from quarterbook.operators.accounts import FILING_KEY, aggregate_expense_accounts
from quarterbook.operators.ledger import source_periods
from quarterbook.schemas import NOT_PROVIDED

MIN_OWN_FILINGS = 4
SCORE_COMPONENTS = ("size", "mix", "reversals")

# Floor on the spread, in natural log units or shares, so near-identical filings don't inflate scores.
MIN_SPREAD = 0.05

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def _build_filing_profiles(ledger: DataFrame) -> DataFrame:
    """Compute each filing's gross expenses, account group mix and reversal share.

    Only leaf accounts are used, so the result is the same with or without summary lines.
    """
    gross_total = F.col("gross_total")
    reversed_total = F.expr("gross_total - net_total")
    return (
        aggregate_expense_accounts(ledger)
        .filter("is_leaf")
        .groupBy(*FILING_KEY, account_group("account"))
        .agg(sum_where("gross").alias("gross"), sum_where("balance").alias("balance"))
        .groupBy(*FILING_KEY)
        .agg(
            sum_where("gross").alias("gross_total"),
            sum_where("balance").alias("net_total"),
            values_by_group("gross").alias("mix"),
        )
        .withColumn(
            "mix",
            F.transform_values(
                "mix", lambda _, amount: safe_divide(amount, gross_total)
            ),
        )
        .withColumn(
            "reversal_share",
            F.zeroifnull(safe_divide(reversed_total, gross_total + reversed_total)),
        )
    )


def _with_category(profiles: DataFrame, registry: DataFrame) -> DataFrame:
    entries = registry.selectExpr(
        "registro_operadora as reg_ans", "entry_id", "modalidade"
    )
    categories = dedup_keep_first(entries, ["reg_ans"], ["entry_id"]).drop("entry_id")
    joined = lookup_join(
        profiles, categories, ["reg_ans"], spread_by=FILING_KEY, bounded_by=entries
    )
    return joined.fillna({"modalidade": NOT_PROVIDED})


def _compute_baselines(filings: DataFrame) -> DataFrame:
    """Compute the median size, median reversal share and mean mix per operator and per category."""
    group_key = ["compared_with", "peer"]
    stacked = filings.selectExpr(
        "*",
        "stack(2, 'operator', reg_ans, 'category', modalidade) as (compared_with, peer)",
    )
    group_stats = stacked.groupBy(*group_key).agg(
        F.count("*").alias("filing_count"),
        F.count_if(F.col("gross_total") > 0).alias("mix_count"),
        F.percentile_approx("gross_total", 0.5, _PERCENTILE_ACCURACY).alias(
            "usual_total"
        ),
        F.percentile_approx("reversal_share", 0.5, _PERCENTILE_ACCURACY).alias(
            "usual_reversal_share"
        ),
    )
    share_sums = (
        stacked.select(*group_key, F.explode("mix").alias("account_group", "share"))
        .groupBy(*group_key, "account_group")
        .agg(F.sum("share").alias("share"))
        .groupBy(*group_key)
        .agg(values_by_group("share").alias("shares"))
    )
    mean_mix = F.transform_values(
        "shares", lambda _, share: safe_divide(share, F.col("mix_count"))
    )
    baseline = F.struct(
        "compared_with",
        "usual_total",
        "usual_reversal_share",
        mean_mix.alias("usual_mix"),
    )
    return group_stats.join(share_sums, group_key).select(
        *group_key, "filing_count", baseline.alias("baseline")
    )


def _with_baseline(filings: DataFrame, baselines: DataFrame) -> DataFrame:
    is_operator = F.col("compared_with") == "operator"
    operator_baselines = baselines.filter(
        is_operator & (F.col("filing_count") >= MIN_OWN_FILINGS)
    )
    joined = filings
    for join_key, baseline_col, baseline_df in (
        ("reg_ans", "own", operator_baselines),
        ("modalidade", "peers", baselines[~is_operator]),
    ):
        lookup = baseline_df.select("peer", "baseline").toDF(join_key, baseline_col)
        joined = lookup_join(joined, lookup, [join_key], spread_by=FILING_KEY)
    resolved = joined.withColumn("baseline", F.coalesce("own", "peers"))
    return resolved.select(*filings.columns, "baseline.*")


def _with_baseline_distances(filings: DataFrame) -> DataFrame:
    """Add each filing's distances from its baseline, using the Hellinger distance for the mix."""
    overlap_terms = F.map_zip_with(
        "mix",
        "usual_mix",
        lambda _, share, baseline_share: F.sqrt(share * baseline_share),
    )
    overlap = F.aggregate(
        F.array_compact(F.map_values(overlap_terms)), F.lit(0.0), lambda acc, x: acc + x
    )
    distances = {
        "size_gap": F.abs(F.log1p("gross_total") - F.log1p("usual_total")),
        "mix_gap": F.sqrt(F.greatest(1 - overlap, F.lit(0.0))),
        "reversals_gap": F.abs(F.col("reversal_share") - F.col("usual_reversal_share")),
    }
    return filings.withColumns(distances).drop("mix", "usual_mix")


def _score_component(component: str) -> Column:
    median = F.col(f"{component}_norm")[0]
    p90 = F.col(f"{component}_norm")[1]
    excess = F.greatest(F.col(f"{component}_gap") - median, F.lit(0.0))
    return excess / F.greatest(p90 - median, F.lit(MIN_SPREAD))


def score_filings(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Rank filings with expenses, most anomalous first, with component scores and the main reason.

    A component scores 0 up to the median distance and 1 at the 90th percentile.
    ``score`` is the Euclidean norm of the three component scores.
    """
    # There are far fewer profiles than accounts, so repartition to avoid writing many small files.
    profiles = materialize(_build_filing_profiles(ledger).repartition(*FILING_KEY))
    filings = materialize(_with_category(profiles, registry))
    distances = checkpoint(
        _with_baseline_distances(
            _with_baseline(filings, materialize(_compute_baselines(filings)))
        )
    )
    quantiles = distances.groupBy("compared_with").agg(
        *(
            F.percentile_approx(
                f"{component}_gap", [0.5, 0.9], _PERCENTILE_ACCURACY
            ).alias(f"{component}_norm")
            for component in SCORE_COMPONENTS
        )
    )
    scores = {
        f"{component}_score": _score_component(component)
        for component in SCORE_COMPONENTS
    }
    # Safe to broadcast: there is one row of quantiles for each of the two baseline types.
    scored = distances.join(F.broadcast(quantiles), "compared_with").withColumns(scores)
    max_score_position = F.array_position(F.array(*scores), F.greatest(*scores)).cast(
        "int"
    )
    report = source_periods(scored).select(
        *FILING_KEY,
        "ano",
        "trimestre",
        "modalidade",
        "compared_with",
        "gross_total",
        "usual_total",
        "reversal_share",
        *scores,
        F.sqrt(sum(F.col(name) ** 2 for name in scores)).alias("score"),
        F.element_at(F.lit(list(SCORE_COMPONENTS)), max_score_position).alias(
            "main_reason"
        ),
    )
    return add_row_number(report, [F.desc("score"), *FILING_KEY], "rank_no")

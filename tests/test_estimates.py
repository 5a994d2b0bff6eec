"""Test sketches against exact results, and models against held-out data and injected anomalies."""

import bisect
import math
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np

from quarterbook.plans import audits, learning, ledger, reports
from quarterbook.plans.common_sql import LEDGER
from tests.support import assert_rows, query_duckdb, read_table_rows, write_tables


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    _, groups = query_duckdb(
        data_dir,
        """SELECT uf, data_referencia, list(valor_despesa ORDER BY valor_despesa)
        FROM fact_despesas JOIN dim_operadoras USING (cnpj)
        WHERE uf <> 'Não Informado' AND data_referencia IS NOT NULL AND valor_despesa IS NOT NULL
        GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in reports.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for uf, reference_date, amounts in groups:
        row, count = estimates[uf, reference_date], len(amounts)
        assert row.line_count == count and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect.bisect_left(amounts, value), bisect.bisect_right(amounts, value)
            )
            assert any(
                abs(rank + 1 - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_approx_quantiles_are_accurate_for_group_spanning_many_partitions(
    spark, tmp_path
):
    count = 2_000_000
    amount_expr = f"cast(id * 7919 % {count} + 1 as decimal(15,2)) as valor_despesa"
    expenses_df = spark.range(count, numPartitions=16).selectExpr(
        "'a' as cnpj", "date '2025-01-01' as data_referencia", amount_expr
    )
    expenses_df.write.parquet(f"{tmp_path}/fact_despesas.parquet")
    write_tables(tmp_path, {"dim_operadoras": [("a", "A", None, None, "SP")]})
    row = reports.approx_amount_quantiles(spark, tmp_path).first()
    for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert abs(float(value) - quantile * count) <= 0.001 * count + 1


def test_approx_operator_counts_are_within_five_percent(spark, data_dir):
    _, exact_counts = query_duckdb(
        data_dir,
        f"""WITH {LEDGER}
        SELECT cd_conta_contabil[:2] AS g, ano, trimestre, count(*), count(DISTINCT reg_ans)
        FROM ledger
        WHERE reg_ans IS NOT NULL AND is_expense AND amount <> 0 AND ano > 0 AND trimestre > 0
        GROUP BY g, ROLLUP (ano, trimestre)""",
    )
    estimates = {
        row[:3]: row
        for row in ledger.approx_active_operators(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for *key, line_count, operator_count in exact_counts:
        assert estimates[tuple(key)].line_count == line_count
        assert abs(estimates[tuple(key)].operator_estimate - operator_count) <= max(
            2, 0.05 * operator_count
        )


def test_forecasts_every_operator_with_history(spark, data_dir):
    _, expected = query_duckdb(
        data_dir,
        """WITH totals AS (
            SELECT cnpj, date_trunc('quarter', data_referencia) AS q, sum(valor_despesa) AS total
            FROM fact_despesas WHERE cnpj IS NOT NULL AND q IS NOT NULL AND valor_despesa > 0
            GROUP BY ALL)
        SELECT cnpj, arg_max(total, q) FILTER (q < held) AS previous, max(total) FILTER (q = held)
        FROM (SELECT *, max(q) OVER () AS held FROM totals)
        GROUP BY cnpj HAVING previous IS NOT NULL""",
    )
    forecasts_df = learning.forecast_operator_expenses(spark, data_dir)
    assert_rows(forecasts_df.drop("forecast"), expected)
    assert all(0 < row.forecast < math.inf for row in forecasts_df.collect())


def test_forecast_beats_naive_baseline(spark, sample_dir):
    rows = learning.forecast_operator_expenses(spark, sample_dir).dropna().collect()

    def mean_abs_log_error(column):
        return np.abs(
            np.log([float(row[column]) / float(row.actual_total) for row in rows])
        ).mean()

    assert len(rows) >= 100
    assert mean_abs_log_error("forecast") < 0.85 * mean_abs_log_error("previous_total")


def test_held_out_quarter_does_not_leak_into_forecast(spark, sample_dir, tmp_path):
    lines = read_table_rows(sample_dir, "fact_despesas")
    latest_date = max(line[2] for line in lines if line[2])
    perturbed_lines = [
        (*line[:4], line[4] * 7) if line[2] == latest_date and line[4] else line
        for line in lines
    ]
    before_df, after_df = (
        learning.forecast_operator_expenses(spark, input_dir).select("cnpj", "forecast")
        for input_dir in (
            sample_dir,
            write_tables(tmp_path, {"fact_despesas": perturbed_lines}),
        )
    )
    assert_rows(after_df, before_df)


def test_segments_are_compact_and_report_distance_to_centroid(spark, data_dir):
    _, group_totals = query_duckdb(
        data_dir,
        """SELECT cnpj, conta_contabil[:2], sum(valor_despesa) FROM fact_despesas
        WHERE cnpj IS NOT NULL AND conta_contabil IS NOT NULL AND valor_despesa > 0 GROUP BY ALL""",
    )
    totals = {(cnpj, group): total for cnpj, group, total in group_totals}
    rows = learning.segment_operators(spark, data_dir).collect()
    assert sorted(row.cnpj for row in rows) == sorted({cnpj for cnpj, _ in totals})
    if not rows:
        return
    groups = {group for _, group in totals}
    features = np.array(
        [[float(totals.get((r.cnpj, g), 0) / r.total) for g in groups] for r in rows]
    )
    segment_ids, assignments = np.unique(
        [row.segment for row in rows], return_inverse=True
    )
    centroids = np.array(
        [
            features[assignments == index].mean(axis=0)
            for index in range(len(segment_ids))
        ]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert np.allclose(features.sum(axis=1), 1)
    assert np.allclose([row.distance for row in rows], assigned_distances)
    if len(rows) >= 100:
        assert list(segment_ids) == list(range(6))
        assert np.mean(distances.argmin(axis=1) == assignments) >= 0.95
        assert np.sum(assigned_distances**2) <= 0.6 * np.sum(
            (features - features.mean(axis=0)) ** 2
        )


def test_category_classifier_beats_majority_class_baseline(spark, data_dir):
    _, expected = query_duckdb(
        data_dir,
        """SELECT cnpj, modalidade,
            CASE WHEN coalesce(modalidade, 'N/A') IN ('N/A', 'Não Informado') THEN 'unknown'
                WHEN cnpj[-1] IN ('7', '8', '9') THEN 'test' ELSE 'train' END
        FROM dim_operadoras
        WHERE cnpj IN (SELECT cnpj FROM fact_despesas WHERE valor_despesa > 0)""",
    )
    predictions_df = learning.predict_operator_category(spark, data_dir)
    assert_rows(predictions_df.drop("predicted"), expected)
    rows = predictions_df.collect()
    train_label_counts = Counter(row.modalidade for row in rows if row.fold == "train")
    assert all(row.predicted in train_label_counts for row in rows)
    test_rows = [row for row in rows if row.fold == "test"]
    if len(test_rows) >= 30:
        baseline_accuracy = np.mean(
            [
                row.modalidade == train_label_counts.most_common(1)[0][0]
                for row in test_rows
            ]
        )
        assert (
            np.mean([row.predicted == row.modalidade for row in test_rows])
            >= baseline_accuracy + 0.25
        )


def test_description_classifier_beats_constant_baseline(spark, data_dir):
    _, expected = query_duckdb(
        data_dir,
        """SELECT descricao, count(cd_conta_contabil) AS coded, count(*) - coded,
            avg(CAST(starts_with(cd_conta_contabil, '4') AS INT)) > 0.5 AS is_expense,
            CASE WHEN is_expense IS NULL THEN 'unknown'
                WHEN length(descricao) % 5 = 0 THEN 'test' ELSE 'train' END
        FROM ledger_lines WHERE descricao IS NOT NULL GROUP BY descricao""",
    )
    predictions_df = learning.classify_uncoded_lines(spark, data_dir)
    assert_rows(predictions_df.drop("predicted"), expected)
    rows = predictions_df.collect()
    distinct_predictions = {(row.descricao.lower(), row.predicted) for row in rows}
    assert (
        len(distinct_predictions) == len(dict(distinct_predictions))
        and None not in dict(distinct_predictions).values()
    )
    test_rows = [row for row in rows if row.fold == "test"]
    if len(test_rows) >= 100:
        baseline_errors = min(Counter(row.is_expense for row in test_rows).values())
        assert (
            sum(row.predicted != row.is_expense for row in test_rows)
            <= 0.25 * baseline_errors
        )


def test_held_out_labels_do_not_leak_into_classifiers(spark, sample_dir, tmp_path):
    operators = [
        (*row[:3], "Outra", row[4]) if row[0].endswith(("7", "8", "9")) else row
        for row in read_table_rows(sample_dir, "dim_operadoras")
    ]
    lines = [
        (*row[:5], "1", *row[6:]) if len(row[6] or "") % 5 == 0 else row
        for row in read_table_rows(sample_dir, "ledger_lines")
    ]
    fact_rows = read_table_rows(sample_dir, "fact_despesas")
    relabelled_dir = write_tables(
        tmp_path,
        {
            "dim_operadoras": operators,
            "ledger_lines": lines,
            "fact_despesas": fact_rows,
        },
    )
    for job in (learning.predict_operator_category, learning.classify_uncoded_lines):
        before_df, after_df = (
            job(spark, input_dir) for input_dir in (sample_dir, relabelled_dir)
        )
        key = before_df.columns[0]
        assert_rows(
            after_df.select(key, "predicted"), before_df.select(key, "predicted")
        )


def test_first_digit_screen_flags_fabricated_but_not_recurring_amounts(spark, tmp_path):
    rng = np.random.default_rng(9)
    entries = [("grown", None, value) for value in rng.lognormal(8, 2, 2000)]
    entries += [("capped", None, value) for value in rng.uniform(450, 500, 60)]
    entries += [("small", None, 5), ("reversed", None, -5)]
    for operator, account in product(range(50), range(10)):
        quarterly_amounts = rng.lognormal(8, 2) * rng.uniform(0.95, 1.05, 12)
        entries += [
            (f"recurring {operator}", f"4{account}", value)
            for value in quarterly_amounts
        ]
    lines = [
        (0, name, None, account, Decimal(f"{value:.2f}"))
        for name, account, value in entries
    ]
    screened_df = audits.first_digit_screen(
        spark, write_tables(tmp_path, {"fact_despesas": lines})
    )
    assert screened_df.count() == 54
    assert_rows(
        screened_df.filter("is_suspect").select("cnpj", "excess_digit"), [("capped", 4)]
    )
    unscored_df = screened_df.filter("is_suspect is null and chi_square is null")
    assert_rows(
        unscored_df.select("cnpj", "line_count"), [("small", 1), ("reversed", 0)]
    )


def test_models_handle_single_training_example(spark, tmp_path):
    lines = [
        (n, "a1", date(2025, month, 1), None, Decimal(5))
        for n, month in enumerate((1, 4))
    ]
    tables = {
        "fact_despesas": [*lines, (9, "b1", None, "41", Decimal(5))],
        "dim_operadoras": [("a1", "A", None, "Seguradora", "SP")],
        "ledger_lines": [
            (1, "a.zip", "1T2025.csv", None, "1", "41", "Despesa", None, "5", None)
        ],
        "operator_registry": [],
    }
    write_tables(tmp_path, tables)
    assert_rows(
        learning.forecast_operator_expenses(spark, tmp_path), [("a1", 5, 5, 5.0)]
    )
    assert_rows(learning.segment_operators(spark, tmp_path), [("b1", 5, 0, 0.0)])
    assert (
        learning.predict_operator_category(spark, tmp_path).first().predicted
        == "Seguradora"
    )
    assert learning.classify_uncoded_lines(spark, tmp_path).first().predicted is True
    assert learning.score_unusual_filings(spark, tmp_path).first().score == 0


def test_scores_and_ranks_every_filing_with_expenses(spark, data_dir):
    _, expected = query_duckdb(
        data_dir,
        r"""SELECT DISTINCT archive_name, arquivo_origem, reg_ans FROM ledger_lines
        WHERE reg_ans IS NOT NULL AND regexp_full_match(cd_conta_contabil, '4\d*')""",
    )
    scored_df = learning.score_unusual_filings(spark, data_dir)
    assert_rows(scored_df.select("archive_name", "arquivo_origem", "reg_ans"), expected)
    rows = scored_df.collect()
    assert [row.rank_no for row in rows] == list(range(1, len(rows) + 1))
    scores = [row.score for row in rows]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)


def test_injected_anomalies_rank_highest_with_correct_reason(spark, tmp_path):
    rng = np.random.default_rng(6)
    injected_anomalies = {("3", 2): "size", ("11", 3): "mix", ("17", 1): "reversals"}
    lines = []
    for operator in map(str, range(40)):
        base_amounts = rng.lognormal(8, 2) * np.array([6, 3, 1, 0.01])
        for year, quarter in [
            (year, quarter) for year in (2024, 2025) for quarter in (1, 2, 3, 4)
        ]:
            amounts = base_amounts * rng.lognormal(0, 0.1, 4)
            with_reversal = [*amounts, -base_amounts[0]]
            anomalous_amounts = {
                "size": amounts * 100,
                "mix": amounts[::-1],
                "reversals": with_reversal,
            }
            if year == 2025:
                amounts = anomalous_amounts.get(
                    injected_anomalies.get((operator, quarter)), amounts
                )
            for account, amount in enumerate(amounts, 41):
                filing = "a.zip", f"{quarter}T{year}.csv", None, operator
                lines.append(
                    (
                        len(lines),
                        *filing,
                        str(account),
                        None,
                        None,
                        f"{amount:.0f}",
                        None,
                    )
                )
    write_tables(tmp_path, {"ledger_lines": lines, "operator_registry": []})
    top_ranked = (
        learning.score_unusual_filings(spark, tmp_path).filter("rank_no <= 3").collect()
    )
    assert {
        (row.reg_ans, row.trimestre): row.main_reason for row in top_ranked
    } == injected_anomalies

"""DuckDB SQL for the expected result of each streaming job after all input is processed."""

from quarterbook.plans.common_sql import ENRICHED, VALIDATED_LINES, LEDGER, total

STREAM_VALIDATE_EXPENSES = f"""WITH {VALIDATED_LINES}, {ENRICHED}
SELECT record_id, judged.ValorDespesas, motivo_rejeicao, Modalidade, UF
FROM judged LEFT JOIN enriched USING (record_id)"""

STREAM_EXPENSE_SUMMARY = f"WITH {VALIDATED_LINES}, {ENRICHED} SELECT * FROM summary"

STREAM_REGION_TOTALS = f"""
SELECT uf, data_referencia, {total("valor_despesa")} AS total, count(*) AS line_count,
    count(DISTINCT cnpj) AS operator_count
FROM fact_despesas JOIN dim_operadoras USING (cnpj)
WHERE valor_despesa IS NOT NULL AND uf <> 'Não Informado' GROUP BY ALL"""

STREAM_LATEST_BALANCES = f"""WITH {LEDGER}
SELECT reg_ans, ano, trimestre, cd_conta_contabil, line_id, amount,
    count(*) OVER account AS version_count
FROM ledger WHERE reg_ans IS NOT NULL AND is_expense AND ano > 0 AND trimestre > 0
WINDOW account AS (PARTITION BY reg_ans, ano, trimestre, cd_conta_contabil)
QUALIFY row_number() OVER (account ORDER BY received_at DESC NULLS LAST, line_id DESC) = 1"""

STREAM_DAILY_INTAKE = f"""WITH {LEDGER}
SELECT CAST(received_at AS DATE) AS received_on, count(*) AS line_count,
    count(*) FILTER (received_at >= quarter_start + INTERVAL 6 MONTH) AS late_count,
    count(*) FILTER (outcome = 'unparseable') AS unparseable_count,
    {total("amount", "is_expense")} AS expense_total
FROM ledger GROUP BY ALL"""

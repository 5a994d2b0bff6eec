"""DuckDB reference queries for the jobs in ``audits``."""

from quarterbook.plans.common_sql import (
    ENRICHED,
    VALIDATED_LEDGER,
    LEDGER,
    is_valid_tax_id,
    total,
)

STAGE_COUNTS = f"""WITH {VALIDATED_LEDGER}, {ENRICHED}
SELECT 'raw' AS stage, count(*) AS row_count FROM ledger
UNION ALL SELECT 'expense', count(*) FROM ledger WHERE is_expense
UNION ALL SELECT 'unparseable_amount', count(*) FROM ledger
    WHERE is_expense AND outcome = 'unparseable'
UNION ALL SELECT 'no_year', count(*) FROM ledger WHERE is_expense AND ano = 0
UNION ALL SELECT 'no_quarter', count(*) FROM ledger WHERE is_expense AND trimestre = 0
UNION ALL SELECT 'joined', count(*) FROM paired
UNION ALL SELECT 'consolidated', count(*) FROM judged
UNION ALL SELECT 'valid', count(*) FROM enriched
UNION ALL SELECT 'rejected', count(motivo_rejeicao) FROM judged
UNION ALL SELECT 'registry', count(*) FROM operator_registry
UNION ALL SELECT 'registry_unique', count(*) FROM first_entries
UNION ALL SELECT 'summary_groups', count(*) FROM summary"""

AMOUNT_RECONCILIATION = f"""WITH {VALIDATED_LEDGER},
parts AS (
    SELECT ano, trimestre, 'ledger' AS part, amount FROM ledger WHERE is_expense
    UNION ALL SELECT ano, trimestre, 'repeat', amount FROM paired
        QUALIFY row_number() OVER (PARTITION BY line_id) > 1
    UNION ALL SELECT Ano, Trimestre, coalesce(motivo_rejeicao, 'valid'), ValorDespesas FROM judged)
SELECT ano, trimestre, {total("amount", "part = 'ledger'")} AS ledger_total,
    {total("amount", "part = 'repeat'")} AS repeat_total,
    {total("amount", "part = 'valid'")} AS valid_total,
    {total("amount", "part = 'CNPJ Inválido'")} AS bad_id_total,
    {total("amount", "part = 'Valor Zerado ou Negativo'")} AS bad_amount_total,
    {total("amount", "part = 'Razão Social Vazia'")} AS bad_name_total
FROM parts GROUP BY ALL"""

REGISTRY_MATCH_AUDIT = rf"""WITH {LEDGER},
filed AS (
    SELECT reg_ans, ltrim(regexp_replace(trim(reg_ans, ' '), '\.0$', ''), '0') AS bare,
        (SELECT count(*) FROM operator_registry WHERE registro_operadora = reg_ans) AS entry_count,
        count(*) AS line_count, {total("amount")} AS total
    FROM ledger WHERE is_expense GROUP BY reg_ans)
SELECT reg_ans, entry_count, line_count, total,
    (SELECT min(registro_operadora) FROM operator_registry
        WHERE ltrim(regexp_replace(trim(registro_operadora, ' '), '\.0$', ''), '0') = bare
            AND bare <> '' AND entry_count = 0
        HAVING count(DISTINCT registro_operadora) = 1) AS likely_registration
FROM filed WHERE entry_count <> 1"""

LEDGER_PROFILE = r"""
SELECT archive_name, column_name, count(*) AS line_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_matches(cell, '\A[ \t]|[ \t]\z')) AS padded_count,
    count(DISTINCT cell) AS distinct_count, CAST(min(length(cell)) AS INT) AS min_length,
    CAST(max(length(cell)) AS INT) AS max_length
FROM ledger_lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    data_referencia, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial, vl_saldo_final))
GROUP BY ALL"""

REPEATED_LEDGER_LINES = f"""WITH {LEDGER},
copies AS (
    SELECT *, min(line_id) OVER (PARTITION BY archive_name, arquivo_origem, data_referencia,
        reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial, vl_saldo_final) AS first_id
    FROM ledger QUALIFY line_id > first_id)
SELECT first_id AS line_id, archive_name, arquivo_origem, reg_ans, cd_conta_contabil,
    count(*) AS copy_count, {total("amount", "is_expense")} AS excess_total
FROM copies GROUP BY ALL"""

PERIOD_DATE_MISMATCHES = rf"""WITH {LEDGER},
dated AS (
    SELECT archive_name, arquivo_origem, quarter_start, data_referencia AS d,
        CASE WHEN regexp_full_match(d, '\d{{4}}-\d\d-\d\d') THEN d
            WHEN regexp_full_match(d, '\d\d/\d\d/\d{{4}}') THEN concat_ws('-', d[7:], d[4:5], d[:2])
            WHEN regexp_full_match(d, '\d{{4}}_0[1-4]')
                THEN concat_ws('-', d[:4], CAST(d[7] AS INT) * 3, 1) END AS iso,
        CASE WHEN iso NOT LIKE '0000%'
            THEN CAST(date_trunc('quarter', TRY_CAST(iso AS DATE)) AS DATE) END AS written
    FROM ledger),
counted AS (
    SELECT *, count(written) OVER (PARTITION BY archive_name, arquivo_origem, written) AS n
    FROM dated)
SELECT archive_name, arquivo_origem, quarter_start,
    count(*) FILTER (written = quarter_start) AS agreeing_count,
    count(written) - agreeing_count AS differing_count,
    count(*) - count(written) AS unreadable_count,
    first(written ORDER BY n DESC, written) AS likely_quarter
FROM counted GROUP BY archive_name, arquivo_origem, quarter_start"""

STAR_INTEGRITY_CHECK = f"""
SELECT 'fact_no_operator' AS rule_name, CAST(fact_id AS VARCHAR) AS row_key
    FROM fact_despesas ANTI JOIN dim_operadoras USING (cnpj)
UNION ALL SELECT 'fact_bad_date', fact_id FROM fact_despesas
    WHERE data_referencia IS NULL OR data_referencia <> date_trunc('quarter', data_referencia)
UNION ALL SELECT 'fact_bad_amount', fact_id FROM fact_despesas WHERE coalesce(valor_despesa, 0) <= 0
UNION ALL SELECT 'dim_bad_tax_id', cnpj FROM dim_operadoras WHERE NOT {is_valid_tax_id("cnpj")}
UNION ALL SELECT 'dim_no_expenses', cnpj FROM dim_operadoras ANTI JOIN fact_despesas USING (cnpj)
UNION ALL SELECT 'dim_too_long', cnpj FROM dim_operadoras
    WHERE length(cnpj) > 20 OR length(registro_ans) > 20 OR length(razao_social) > 255
        OR length(modalidade) > 100 OR length(uf) > 2"""

FIRST_DIGIT_SCREEN = """
WITH lines AS (
    SELECT cnpj, CAST(regexp_extract(CAST(valor_despesa AS VARCHAR), '[1-9]') AS INT) AS first,
        1 / count(*) OVER (
            PARTITION BY cnpj, conta_contabil, if(conta_contabil IS NULL, valor_despesa, 0))
            AS weight
    FROM fact_despesas WHERE valor_despesa > 0),
shares AS (
    SELECT cnpj, digit, count(*) AS lines, CAST(sum(weight) AS BIGINT) AS series,
        log10(1 + 1 / digit) AS expected,
        CASE WHEN count(*) >= 50 THEN sum(if(first = digit, weight, 0)) / series - expected END
            AS excess
    FROM lines, range(1, 10) AS digits(digit) GROUP BY cnpj, digit)
SELECT cnpj, coalesce(max(lines), 0) AS line_count, coalesce(max(series), 0) AS series_count,
    avg(abs(excess)) AS mean_deviation,
    series_count * sum(excess * excess / expected) AS chi_square,
    arg_max(digit, excess) AS excess_digit,
    chi_square > 26.12 AND mean_deviation > 0.015 AS is_suspect
FROM (SELECT DISTINCT cnpj FROM fact_despesas WHERE cnpj IS NOT NULL) LEFT JOIN shares USING (cnpj)
GROUP BY cnpj"""

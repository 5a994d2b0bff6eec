"""DuckDB reference queries for the jobs in ``ledger``."""

from quarterbook.plans.common_sql import LEDGER, parse_brazilian_decimal, total

NORMALIZE_LEDGER = f"""WITH {LEDGER}
SELECT line_id, reg_ans, cd_conta_contabil, descricao, amount AS vl_saldo_final, arquivo_origem
FROM ledger WHERE is_expense"""

PARSE_AMOUNTS = f"WITH {LEDGER} SELECT line_id, amount, outcome FROM ledger"

SOURCE_PERIODS = f"""WITH {LEDGER}
SELECT arquivo_origem, ano, trimestre, quarter_start, count(*) AS line_count
FROM ledger GROUP BY ALL"""

STAGE_FILE_ROUND_TRIP = """
SELECT line_id, nullif(reg_ans, '') AS reg_ans, nullif(cd_conta_contabil, '') AS cd_conta_contabil,
    nullif(descricao, '') AS descricao, nullif(vl_saldo_final, '') AS vl_saldo_final,
    nullif(arquivo_origem, '') AS arquivo_origem
FROM ledger_lines"""

APPLY_RESTATEMENTS = f"""WITH {LEDGER},
lines AS (
    SELECT *, first_value(archive_name) OVER (
        PARTITION BY reg_ans, ano, trimestre ORDER BY received_at DESC NULLS LAST, line_id DESC)
        AS latest
    FROM ledger WHERE reg_ans IS NOT NULL AND ano > 0 AND trimestre > 0)
SELECT reg_ans, ano, trimestre, latest AS archive_name,
    count(*) FILTER (lines.archive_name = latest) AS kept_count,
    count(*) FILTER (lines.archive_name <> latest) AS superseded_count,
    {total("amount", "is_expense AND lines.archive_name = latest")} AS expense_total
FROM lines GROUP BY reg_ans, ano, trimestre, latest"""

BALANCE_CONTINUITY = f"""WITH {LEDGER},
latest AS (
    SELECT *, {parse_brazilian_decimal("vl_saldo_inicial")} AS opening FROM ledger
    WHERE ano > 0 AND trimestre > 0
    QUALIFY 1 = row_number() OVER (PARTITION BY reg_ans, ano, trimestre, cd_conta_contabil
        ORDER BY received_at DESC NULLS LAST, line_id DESC)),
compared AS (
    SELECT reg_ans, ano, this.trimestre, cd_conta_contabil, abs(this.opening - past.parsed) AS gap
    FROM latest this JOIN latest past USING (reg_ans, ano, cd_conta_contabil)
    WHERE past.trimestre = this.trimestre - 1 AND gap IS NOT NULL)
SELECT reg_ans, ano, trimestre, count(*) AS compared_count,
    count(*) FILTER (gap > 0) AS break_count, {total("gap")} AS gap_total,
    first(cd_conta_contabil ORDER BY gap DESC, cd_conta_contabil) FILTER (gap > 0) AS worst_account
FROM compared GROUP BY ALL"""

NET_OF_REVERSALS = f"""WITH {LEDGER}
SELECT reg_ans, ano, trimestre, {total("amount", "amount > 0")} AS gross_total,
    {total("-amount", "amount < 0")} AS reversal_total,
    count(*) FILTER (amount < 0) AS reversal_count, {total("amount")} AS net_total,
    reversal_total / nullif(gross_total, 0) AS reversal_share
FROM ledger WHERE is_expense AND amount <> 0 GROUP BY reg_ans, ano, trimestre"""

_BALANCES = rf"""{LEDGER},
balances AS (
    SELECT archive_name, arquivo_origem, reg_ans, ano, trimestre, cd_conta_contabil AS code,
        count(*) AS line_count, {total("amount")} AS balance
    FROM ledger WHERE reg_ans IS NOT NULL AND regexp_full_match(cd_conta_contabil, '\d+')
    GROUP BY ALL),
ancestry AS (
    SELECT archive_name, arquivo_origem, reg_ans, a.code, a.balance, b.code AS child,
        b.balance AS child_balance
    FROM balances a JOIN balances b USING (archive_name, arquivo_origem, reg_ans)
    WHERE starts_with(b.code, a.code) AND b.code <> a.code)"""

ACCOUNT_ROLLUP = f"""WITH {_BALANCES},
placed AS (
    SELECT b.*, p.code IS NULL AS is_leaf,
        unnest(list_distinct([b.code[:1], b.code[:2], b.code[:3]])) AS account_prefix
    FROM balances b
    LEFT JOIN (SELECT DISTINCT archive_name, arquivo_origem, reg_ans, code FROM ancestry) p
        USING (archive_name, arquivo_origem, reg_ans, code)
    WHERE starts_with(b.code, '4'))
SELECT ano, trimestre, account_prefix,
    CAST(coalesce(sum(line_count) FILTER (is_leaf), 0) AS BIGINT) AS leaf_count,
    {total("balance", "is_leaf")} AS leaf_total, {total("balance")} AS plain_total
FROM placed GROUP BY ALL"""

PARENT_ACCOUNT_CHECK = f"""WITH {_BALANCES},
children AS (
    FROM ancestry QUALIFY length(code) = max(length(code))
        OVER (PARTITION BY archive_name, arquivo_origem, reg_ans, child))
SELECT archive_name, arquivo_origem, reg_ans, code AS cd_conta_contabil, balance AS reported,
    {total("child_balance")} AS children_total, count(*) AS child_count
FROM children GROUP BY ALL HAVING sum(child_balance) <> balance"""

EXPENSE_TO_REVENUE = rf"""WITH {LEDGER},
kept AS (
    SELECT reg_ans, ano, trimestre, cd_conta_contabil AS code, amount
    FROM ledger SEMI JOIN ({APPLY_RESTATEMENTS}) USING (reg_ans, ano, trimestre, archive_name)
    WHERE regexp_full_match(cd_conta_contabil, '[34]\d*')),
leaves AS (
    FROM kept a WHERE NOT EXISTS (
        FROM kept b WHERE a.reg_ans = b.reg_ans AND a.ano = b.ano AND a.trimestre = b.trimestre
            AND starts_with(b.code, a.code) AND b.code <> a.code))
SELECT reg_ans, ano, trimestre, {total("amount", "code[1] = '3'")} AS revenue,
    {total("amount", "code[1] = '4'")} AS expenses,
    CAST(revenue - expenses AS DECIMAL(25,2)) AS surplus,
    CASE WHEN revenue > 0 THEN expenses / revenue END AS expense_ratio
FROM leaves GROUP BY reg_ans, ano, trimestre"""

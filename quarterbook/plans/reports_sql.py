"""DuckDB reference queries for the jobs in ``reports``."""

from quarterbook.plans.common_sql import total

_TOTAL_EXPR = total("valor_despesa")
_MEAN_EXPR = "CAST(sum(valor_despesa) AS DOUBLE) / count(valor_despesa)"
_STAR_JOIN = (
    "fact_despesas JOIN dim_operadoras USING (cnpj) WHERE valor_despesa IS NOT NULL"
)

_QUARTER_TOTALS_CTE = f"""
quarters AS (
    SELECT cnpj, CAST(date_trunc('quarter', data_referencia) AS DATE) AS quarter_start,
        year(data_referencia) * 4 + quarter(data_referencia) AS q, {_TOTAL_EXPR} AS total
    FROM fact_despesas
    WHERE cnpj IS NOT NULL AND data_referencia IS NOT NULL AND valor_despesa IS NOT NULL
    GROUP BY ALL)"""

WAREHOUSE_OVERVIEW = f"""
SELECT min(data_referencia) AS first_period, max(data_referencia) AS last_period,
    count(*) AS line_count, count(*) - count(data_referencia) AS undated_count,
    count(DISTINCT cnpj) AS operator_count, {total("valor_despesa")} AS total_geral,
    coalesce(avg(valor_despesa), 0) AS media_lancamento
FROM fact_despesas"""

TOP_GROWTH = f"""
WITH totals AS (
    SELECT cnpj, razao_social, data_referencia, {_TOTAL_EXPR} AS total,
        CAST(sum(valor_despesa) * 100 AS HUGEINT) AS cents
    FROM {_STAR_JOIN} GROUP BY ALL),
growth AS (
    SELECT cnpj, a.razao_social, a.total AS valor_inicial, b.total AS valor_final,
        sign(b.cents - a.cents) * ((abs(b.cents - a.cents) * 20000 + a.cents) // (2 * a.cents))
            / 100 AS crescimento_pct
    FROM totals a JOIN totals b USING (cnpj)
    WHERE a.data_referencia = (SELECT min(data_referencia) FROM fact_despesas) AND a.total > 0
        AND b.data_referencia = (SELECT max(data_referencia) FROM fact_despesas))
SELECT CAST(row_number() OVER (ORDER BY crescimento_pct DESC, cnpj) AS INT) AS rank_no, *
FROM growth QUALIFY rank_no <= 5"""

TOP_REGIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(valor_despesa) DESC, uf) AS INT) AS rank_no, uf,
    {_TOTAL_EXPR} AS total_despesas_estado, {_MEAN_EXPR} AS media_por_lancamento,
    count(DISTINCT cnpj) AS qtd_operadoras
FROM {_STAR_JOIN} AND uf <> 'Não Informado' GROUP BY uf QUALIFY rank_no <= 5"""

TOP_OPERATORS = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, razao_social NULLS FIRST) AS INT) AS rank_no, *
FROM (SELECT razao_social, {_TOTAL_EXPR} AS total FROM {_STAR_JOIN} GROUP BY ALL) QUALIFY rank_no <= 5"""

REGION_DISTRIBUTION = f"""
SELECT uf, {_TOTAL_EXPR} AS total, count(*) AS line_count, count(DISTINCT cnpj) AS operator_count
FROM {_STAR_JOIN} AND uf <> 'Não Informado' GROUP BY uf"""

PERIOD_MEAN = f"""
SELECT data_referencia, {_TOTAL_EXPR} AS market_total, count(*) AS market_lines, {_MEAN_EXPR} AS media_mercado
FROM fact_despesas WHERE data_referencia IS NOT NULL AND valor_despesa IS NOT NULL GROUP BY ALL"""

MARKET_BENCHMARK = f"""
SELECT cnpj, data_referencia, {_TOTAL_EXPR} AS total_op, count(*) AS line_count, media_mercado,
    CAST(sum(valor_despesa) * market_lines > market_total AS INT) AS acima_da_media
FROM fact_despesas JOIN ({PERIOD_MEAN}) USING (data_referencia)
WHERE cnpj IS NOT NULL AND valor_despesa IS NOT NULL
GROUP BY cnpj, data_referencia, media_mercado, market_total, market_lines"""

ABOVE_MARKET = f"""
SELECT cnpj, razao_social, count(*) AS qtd_trimestres_acima
FROM ({MARKET_BENCHMARK}) JOIN dim_operadoras USING (cnpj)
WHERE acima_da_media = 1 GROUP BY ALL HAVING count(*) >= 2"""

ABOVE_MARKET_BY_NAME = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, razao_social NULLS FIRST) AS INT) AS rank_no,
    razao_social, count(*) AS qtd_trimestres_acima
FROM ({MARKET_BENCHMARK}) JOIN dim_operadoras USING (cnpj)
WHERE acima_da_media = 1 GROUP BY razao_social HAVING count(*) >= 2 QUALIFY rank_no <= 10"""

DASHBOARD_STATISTICS = f"""
WITH amounts AS (
    SELECT 'total_geral' AS section, CAST(NULL AS VARCHAR) AS label, {_TOTAL_EXPR} AS total,
        CAST({_TOTAL_EXPR} AS DOUBLE) AS amount FROM fact_despesas
    UNION ALL SELECT 'media_lancamento', NULL, 0, coalesce({_MEAN_EXPR}, 0) FROM fact_despesas
    UNION ALL SELECT 'top_5_operadoras', razao_social, {_TOTAL_EXPR}, {_TOTAL_EXPR} FROM {_STAR_JOIN} GROUP BY ALL
    UNION ALL SELECT 'distribuicao_uf', uf, {_TOTAL_EXPR}, {_TOTAL_EXPR}
        FROM {_STAR_JOIN} AND uf <> 'Não Informado' GROUP BY ALL)
SELECT section,
    CAST(row_number() OVER (PARTITION BY section ORDER BY total DESC, label NULLS FIRST) AS INT)
        AS rank_no,
    label, amount
FROM amounts QUALIFY rank_no <= 5 OR section = 'distribuicao_uf'"""


def _format_money_sql(thousandths: str) -> str:
    integer_part = f"replace(format('{{:,}}', CAST(abs({thousandths}) // 1000 AS BIGINT)), ',', '.')"
    fractional_part = f"lpad(CAST(abs({thousandths}) % 1000 AS VARCHAR), 3, '0')"
    return f"""CASE WHEN {thousandths} < 0 THEN '-' ELSE '' END
        || {integer_part} || ',' || regexp_replace({fractional_part}, '0$', '')"""


LOCALIZED_REPORT = f"""
WITH totals AS (
    SELECT cnpj, data_referencia, CAST({_TOTAL_EXPR} * 1000 AS HUGEINT) AS total,
        greatest(count(valor_despesa), 1) AS n
    FROM fact_despesas GROUP BY ALL),
means AS (SELECT *, sign(total) * ((2 * abs(total) + n) // (2 * n)) AS mean FROM totals)
SELECT cnpj, data_referencia, coalesce(strftime(data_referencia, '%d/%m/%Y'), '-') AS date_text,
    {_format_money_sql("total")} AS total_text, {_format_money_sql("mean")} AS mean_text
FROM means"""

QUARTERLY_GROWTH = f"""WITH {_QUARTER_TOTALS_CTE}
SELECT cnpj, quarter_start, total,
    (SELECT (a.total - b.total) * 100 / b.total FROM quarters b
        WHERE b.cnpj = a.cnpj AND b.q = a.q - 1 AND b.total > 0) AS quarter_pct,
    (SELECT (a.total - b.total) * 100 / b.total FROM quarters b
        WHERE b.cnpj = a.cnpj AND b.q = a.q - 4 AND b.total > 0) AS year_pct,
    (SELECT {total("b.total")} FROM quarters b
        WHERE b.cnpj = a.cnpj AND b.q BETWEEN a.q - 3 AND a.q) AS trailing_total
FROM quarters a"""

QUARTERLY_VOLATILITY = f"""WITH {_QUARTER_TOTALS_CTE}
SELECT cnpj, count(*) AS quarter_count, CAST(sum(total) AS DOUBLE) / count(*) AS mean_total,
    coalesce(stddev_samp(total), 0) AS deviation,
    CASE WHEN mean_total > 0 THEN deviation / mean_total END AS variation,
    (count(*) * sum(q * total) - sum(q) * sum(total))
        / nullif(count(*) * sum(q * q) - sum(q) * sum(q), 0) AS trend
FROM quarters GROUP BY cnpj"""

ABOVE_PEER_STREAKS = f"""WITH {_QUARTER_TOTALS_CTE},
above AS (
    SELECT * FROM quarters JOIN dim_operadoras USING (cnpj)
    WINDOW peers AS (PARTITION BY modalidade, q)
    QUALIFY total * count(*) OVER peers > sum(total) OVER peers),
runs AS (SELECT *, q - row_number() OVER (PARTITION BY cnpj ORDER BY q) AS run FROM above)
SELECT cnpj, min(quarter_start) AS first_quarter, max(quarter_start) AS last_quarter, modalidade,
    count(*) AS quarter_count, {total("runs.total")} AS total
FROM runs GROUP BY cnpj, modalidade, run HAVING count(*) >= 2"""

FILING_GAPS = """
WITH reported AS (
    SELECT DISTINCT cnpj, year(data_referencia) * 4 + quarter(data_referencia) - 1 AS q
    FROM fact_despesas WHERE cnpj IS NOT NULL AND data_referencia IS NOT NULL),
missing AS (
    SELECT cnpj, unnest(generate_series(min(q), (SELECT max(q) FROM reported))) AS q
    FROM reported GROUP BY cnpj
    EXCEPT SELECT cnpj, q FROM reported),
runs AS (
    SELECT *, make_date(q // 4, q % 4 * 3 + 1, 1) AS quarter_start,
        q - row_number() OVER (PARTITION BY cnpj ORDER BY q) AS run
    FROM missing)
SELECT cnpj, min(quarter_start) AS first_missing, max(quarter_start) AS last_missing,
    CAST(count(*) AS INT) AS quarter_count, max(q) < (SELECT max(q) FROM reported) AS has_resumed
FROM runs GROUP BY cnpj, run"""

GROWTH_BRIDGE = f"""WITH {_QUARTER_TOTALS_CTE},
paired AS (
    SELECT CAST(coalesce(a.quarter_start, b.quarter_start + INTERVAL 3 MONTH) AS DATE) AS day,
        a.total AS later, b.total AS earlier
    FROM quarters a FULL JOIN quarters b ON a.cnpj = b.cnpj AND a.q = b.q + 1)
SELECT day AS quarter_start, {total("earlier")} AS previous_total,
    {total("later", "earlier IS NULL")} AS entered,
    {total("later - earlier", "later > earlier")} AS grew,
    {total("later - earlier", "later < earlier")} AS shrank,
    {total("-earlier", "later IS NULL")} AS departed, {total("later")} AS total
FROM paired WHERE day <= (SELECT max(quarter_start) FROM quarters) GROUP BY day"""

REGION_CATEGORY_CUBE = f"""
SELECT CAST(grouping(uf, modalidade, data_referencia) AS INT) AS rolled_up, uf, modalidade,
    data_referencia, {_TOTAL_EXPR} AS total, count(*) AS line_count, {_MEAN_EXPR} AS mean_line,
    count(DISTINCT cnpj) AS operator_count
FROM {_STAR_JOIN} GROUP BY CUBE (uf, modalidade, data_referencia) HAVING count(*) > 0"""

STATE_MARKET_LEADERS = f"""
WITH totals AS (
    SELECT uf, data_referencia, cnpj, razao_social, {_TOTAL_EXPR} AS total
    FROM {_STAR_JOIN} AND uf <> 'Não Informado' AND data_referencia IS NOT NULL
    GROUP BY ALL HAVING sum(valor_despesa) > 0),
shares AS (
    SELECT *, total / sum(total) OVER (PARTITION BY uf, data_referencia) AS market_share
    FROM totals)
SELECT uf, data_referencia,
    CAST(row_number() OVER (market ORDER BY total DESC, cnpj) AS INT) AS rank_no, cnpj,
    razao_social, total, market_share, sum(market_share ** 2) OVER market AS concentration
FROM shares WINDOW market AS (PARTITION BY uf, data_referencia) QUALIFY rank_no <= 3"""

EXPENSE_OUTLIERS = """
WITH lines AS (
    SELECT *, median(CAST(valor_despesa AS DECIMAL(20,3))) OVER account AS middle
    FROM fact_despesas WHERE cnpj IS NOT NULL AND conta_contabil IS NOT NULL AND valor_despesa > 0
    WINDOW account AS (PARTITION BY cnpj, conta_contabil) QUALIFY count(*) OVER account >= 5)
SELECT fact_id, cnpj, conta_contabil, data_referencia, valor_despesa,
    CAST(middle AS DOUBLE) AS median_amount, valor_despesa / middle AS ratio
FROM lines WHERE valor_despesa > middle * 10 OR valor_despesa * 10 < middle"""

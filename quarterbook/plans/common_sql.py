"""Pieces of DuckDB SQL that the statements of several jobs share.

They say what a result is in the plainest way, line by line, and share no design with the jobs.
"""


def parse_point_decimal(text: str) -> str:
    number = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return rf"TRY_CAST(regexp_extract({text}, '\A[\s\v]*({number})[\s\v]*\z', 1) AS DECIMAL(15,2))"


def parse_brazilian_decimal(text: str) -> str:
    return parse_point_decimal(f"replace(replace({text}, '.', ''), ',', '.')")


def is_valid_tax_id(text: str) -> str:
    digits = f"regexp_replace({text}, '[^0-9]', '', 'g')"

    def check(length: int) -> str:
        weighted = f"(ascii({digits}[i]) - 48) * (2 + ({length} - i) % 8)"
        rest = f"list_sum([{weighted} FOR i IN range(1, {length + 1})]) % 11"
        return f"'00987654321'[CAST({rest} AS INT) + 1] = {digits}[{length + 1}]"

    return f"""coalesce(length({digits}) = 14 AND {digits} <> repeat({digits}[1], 14)
        AND {check(12)} AND {check(13)}, false)"""


def is_valid_name(text: str) -> str:
    return rf"coalesce(regexp_matches({text}, '[^\t-\r\x85\pZ]') AND {text} <> 'N/A', false)"


def rejection_reason(tax_id: str, amount: str, name: str) -> str:
    return f"""CASE WHEN NOT {is_valid_tax_id(tax_id)} THEN 'CNPJ Inválido'
        WHEN coalesce({amount}, 0) <= 0 THEN 'Valor Zerado ou Negativo'
        WHEN NOT {is_valid_name(name)} THEN 'Razão Social Vazia' END"""


def total(amount: str, where: str = "true") -> str:
    return f"CAST(coalesce(sum({amount}) FILTER ({where}), 0) AS DECIMAL(25,2))"


# Defines "ledger": every ledger line with its amount, period and class.
LEDGER = rf"""
read_ledger AS (
    SELECT *,
        {parse_brazilian_decimal("vl_saldo_final")} AS parsed,
        coalesce(TRY_CAST(regexp_extract(arquivo_origem, '\d{{4}}') AS INT), 0) AS ano,
        coalesce(TRY_CAST(regexp_extract(arquivo_origem, '(\d)T', 1) AS INT), 0) AS trimestre
    FROM ledger_lines),
ledger AS (
    SELECT *,
        CASE WHEN vl_saldo_final IS NOT NULL THEN coalesce(parsed, 0) END AS amount,
        CASE WHEN vl_saldo_final IS NULL THEN 'missing'
            WHEN parsed IS NULL THEN 'unparseable' ELSE 'parsed' END AS outcome,
        CASE WHEN ano > 0 THEN make_date(
            ano, CASE trimestre WHEN 2 THEN 4 WHEN 3 THEN 7 WHEN 4 THEN 10 ELSE 1 END, 1)
        END AS quarter_start,
        coalesce(starts_with(cd_conta_contabil, '4'), false) AS is_expense
    FROM read_ledger)"""

# Defines "paired", expense lines by registry entries, and "judged", those that are not zero.
VALIDATED_LEDGER = f"""{LEDGER},
paired AS (
    SELECT l.*, r.entry_id, r.cnpj AS tax_id, r.razao_social AS own_name,
        first_value(r.razao_social) OVER (PARTITION BY r.cnpj ORDER BY line_id, entry_id)
            AS first_name
    FROM ledger l LEFT JOIN operator_registry r ON r.registro_operadora = l.reg_ans
    WHERE is_expense),
consolidated AS (
    SELECT line_id, entry_id, quarter_start, coalesce(tax_id, 'N/A') AS CNPJ,
        coalesce(CASE WHEN tax_id IS NOT NULL THEN first_name END, own_name, 'N/A') AS RazaoSocial,
        trimestre AS Trimestre, ano AS Ano, amount AS ValorDespesas
    FROM paired WHERE amount IS DISTINCT FROM 0),
judged AS (
    SELECT *, {rejection_reason("CNPJ", "ValorDespesas", "RazaoSocial")} AS motivo_rejeicao
    FROM consolidated)"""

# Defines "judged" from the table of consolidated lines.
VALIDATED_LINES = f"""
consolidated AS (
    SELECT record_id, cnpj AS CNPJ, razao_social AS RazaoSocial, trimestre AS Trimestre,
        ano AS Ano, coalesce({parse_point_decimal("valor_despesas")}, 0) AS ValorDespesas
    FROM consolidated_lines),
judged AS (
    SELECT *, {rejection_reason("CNPJ", "ValorDespesas", "RazaoSocial")} AS motivo_rejeicao
    FROM consolidated)"""

DEDUPED_REGISTRY = """
first_entries AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj) AS entry_count FROM operator_registry
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY entry_id) = 1)"""

# Follows either definition of "judged", and defines "enriched" and "summary".
ENRICHED = f"""{DEDUPED_REGISTRY},
enriched AS (
    SELECT j.* EXCLUDE (motivo_rejeicao), coalesce(r.modalidade, 'Não Informado') AS Modalidade,
        r.registro_operadora AS RegistroANS, coalesce(r.uf, 'Não Informado') AS UF
    FROM judged j LEFT JOIN first_entries r ON r.cnpj = j.CNPJ
    WHERE motivo_rejeicao IS NULL),
sums AS (
    SELECT RazaoSocial, UF, {total("ValorDespesas")} AS total, count(*) AS n,
        CAST(sum(ValorDespesas) * 100 AS HUGEINT) AS cents,
        coalesce(stddev_samp(CAST(ValorDespesas AS DECIMAL(25,2)) * 100), 0) AS deviation
    FROM enriched GROUP BY ALL),
summary AS (
    SELECT RazaoSocial, UF, total AS Total_Despesas,
        (cents // n + CAST(2 * (cents % n) + (cents // n) % 2 > n AS INT)) / 100 AS Media_Despesas,
        round_even(deviation, 0) / 100 AS Desvio_Padrao, n AS Qtd_Registros
    FROM sums)"""

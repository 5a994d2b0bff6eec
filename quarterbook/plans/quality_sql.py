"""DuckDB reference queries for the jobs in ``quality``."""

from quarterbook.plans.common_sql import (
    VALIDATED_LINES,
    is_valid_name,
    is_valid_tax_id,
    total,
    rejection_reason,
)

CHECK_TAX_IDS = f"""
SELECT record_id, cnpj, {is_valid_tax_id("cnpj")} AS is_valid FROM consolidated_lines"""

CANONICAL_NAMES = """
WITH lines AS (
    SELECT record_id, cnpj, razao_social AS own,
        first_value(razao_social) OVER (PARTITION BY cnpj ORDER BY record_id) AS first_name
    FROM consolidated_lines)
SELECT record_id, cnpj,
    CASE WHEN cnpj <> 'N/A' AND first_name <> 'N/A' THEN first_name ELSE own END AS razao_social,
    razao_social IS DISTINCT FROM own AS was_renamed
FROM lines"""

REJECTION_REPORT = f"""WITH {VALIDATED_LINES},
tested AS (
    SELECT *, NOT {is_valid_tax_id("CNPJ")} AS bad_id, ValorDespesas <= 0 AS bad_amount,
        NOT {is_valid_name("RazaoSocial")} AS bad_name
    FROM judged)
SELECT CNPJ AS cnpj, count(*) AS line_count, count(motivo_rejeicao) AS rejected_count,
    count(*) FILTER (bad_id) AS bad_id_count, count(*) FILTER (bad_amount) AS bad_amount_count,
    count(*) FILTER (bad_name) AS bad_name_count,
    count(*) FILTER (bad_id AND (bad_amount OR bad_name) OR bad_amount AND bad_name)
        AS multi_fault_count,
    {total("ValorDespesas", "motivo_rejeicao IS NOT NULL")} AS rejected_total
FROM tested GROUP BY ALL HAVING rejected_count > 0"""

AUDIT_SAMPLE = f"""WITH {VALIDATED_LINES}
SELECT record_id, coalesce(motivo_rejeicao, 'valid') AS verdict, Ano AS ano, Trimestre AS trimestre,
    CNPJ AS cnpj, ValorDespesas, count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 20) AS weight
FROM judged WINDOW stratum AS (PARTITION BY motivo_rejeicao, Ano, Trimestre)
QUALIFY row_number() OVER (stratum ORDER BY sha256(CAST(record_id AS VARCHAR))) <= 20"""

REPLAY_QUARANTINE = rf"""WITH {VALIDATED_LINES},
restored AS (
    SELECT *,
        CASE WHEN regexp_full_match(CNPJ, '\d{{1,14}}(\.0)?')
            THEN lpad(split_part(CNPJ, '.', 1), 14, '0') ELSE CNPJ END AS tax_id
    FROM judged WHERE motivo_rejeicao IS NOT NULL),
repaired AS (
    SELECT record_id, tax_id AS CNPJ,
        CASE WHEN {is_valid_name("RazaoSocial")} THEN RazaoSocial ELSE coalesce(
            (SELECT arg_min(r.razao_social, entry_id) FROM operator_registry r
                WHERE r.cnpj = tax_id AND {is_valid_name("r.razao_social")}),
            RazaoSocial) END AS RazaoSocial,
        ValorDespesas, motivo_rejeicao AS old_reason
    FROM restored)
SELECT *, {rejection_reason("CNPJ", "ValorDespesas", "RazaoSocial")} AS new_reason FROM repaired"""

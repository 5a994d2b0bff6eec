"""Randomly generated input tables of edge-case values. All names, ids and files are synthetic."""

import random
import zipfile
from datetime import date, datetime
from decimal import Decimal

from tests.support import make_tax_id, make_zip

VALID_IDS = [make_tax_id(number * 1234567) for number in range(1, 13)] + [
    "01.234.567/0001-95"
]

# Each pool lists typical values first, repeated to increase their weight, followed by edge cases.
TAX_IDS = VALID_IDS * 3
TAX_IDS += [
    None,
    "",
    "N/A",
    "00000000000000",
    "11222333000180",
    "1234567000195",
    "1234567000195.0",
]
TAX_IDS += [
    " 01234567000195\n",
    "x01234567000195",
    "\u06601234567000195",
    "012345670001950",
]

NAMES = [
    "ALFA SAÚDE",
    "ALFA SAÚDE",
    "alfa saúde",
    "ALFA SAUDE S/A",
    "BETA",
    "BETO",
    "B",
] * 3
NAMES += [
    None,
    "",
    " ",
    "\xa0\t",
    "N/A",
    "n/a",
    'GAMA "DO" NORTE;\nLTDA',
    "100% _ \\ VIDA",
]
NAMES += ["ALFA SAU\N{COMBINING ACUTE ACCENT}DE", "😀", "\N{HALFWIDTH WHITE CIRCLE}"]
NAMES += [
    "COOPERATIVA DE TRABALHO MÉDICO DO NORTE",
    "COOPERATIVA DE TRABALHO MÉDICO DO LESTE",
]

REGISTRATIONS = [f"{number:06}" for number in range(1, 15)] * 2
REGISTRATIONS += [None, "", "1", "000002.0", " 000003 ", "0", "4.0.0", "999999"]

STATES = [
    "SP",
    "SP",
    "RJ",
    "MG",
    "BA",
    "RS",
    "PR",
    "sp",
    " SP",
    "",
    None,
    "Não Informado",
    "N/A",
]
CATEGORIES = [
    "Autogestão",
    "Seguradora",
    "Filantropia",
    "",
    None,
    "Não Informado",
    "N/A",
]

ACCOUNTS = [
    "4",
    "41",
    "411",
    "41101",
    "411012345",
    "411019999",
    "42",
    "421000001",
    "43",
] * 2
ACCOUNTS += [None, "", "3", "311", "311000001", " 411", "4.1.1", "41\n", "4x", "04"]

SOURCES = ["1T2024.csv", "2T2024.csv", "4T2025.TXT"] * 3
SOURCES += [
    "3t2025.csv",
    "2T24.csv",
    "relatório.csv",
    "7T2025.csv",
    "0000_1T.csv",
    "2024 3Tri.txt",
]

RAW_DATES = ["2024-01-01", "15/05/2024", "2025_04", "2024-02-29"] * 2
RAW_DATES += [None, "", "2025-02-29", "31/04/2024", "2024_05", "0000-01-01", "0000_01"]
RAW_DATES += ["2024-1-1", "s/d", " 2024-01-01", "2024-01-01\n"]

BALANCES = ["1.234,56", "10,00", "0,01", "99.999,99", "7", "250,5"] * 3
BALANCES += [
    None,
    "",
    " ",
    "0,00",
    "-50,00",
    "+1,005",
    "-0,004",
    "1000.50",
    "R$ 1,00",
    "(1,00)",
]
BALANCES += ["1,2,3", "NaN", "1_000", "1,5E+3", "\t12,00\n", "9.999.999.999.999,995"]
BALANCES += ["\u0661\u0662", ",5", "5,", "1d"]

AMOUNTS = ["1234.56", "10.00", "0.01", "99999.99", "7", "250.5"] * 5
AMOUNTS += [
    None,
    "",
    "0",
    "-50.00",
    "0.004",
    "0.005",
    "1,5",
    "NaN",
    "Infinity",
    "1e3",
    " 12.5 ",
]
AMOUNTS += ["1e13"]

DESCRIPTIONS = [
    "Despesa de exames",
    "DESPESA DE EXAMES",
    "Receita de planos",
    "Custo da sede",
]
DESCRIPTIONS += [
    None,
    "",
    " padded\t",
    'a;"b"\\',
    "two\r\nlines",
    "lone\rreturn",
    "nul\x00;",
]
DESCRIPTIONS += ["N/A", "#", '"', "long " * 2000]

TIMES = [
    None,
    datetime(2024, 5, 1, 12),
    datetime(2024, 7, 1),
    datetime(2024, 12, 31, 23, 59, 59),
]
TIMES += [datetime(2025, 1, 1), datetime(2026, 3, 31, 23, 59), datetime(2026, 4, 1)]

QUARTERS = [
    date(year, month, 1) for year in (2020, 2021, 2022) for month in (1, 4, 7, 10)
]

_LEDGER_HEADERS = [
    "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL",
    " cd_operadora ;Conta;ds_conta;valor;SALDO",
    "REGISTRO_ANS,CONTA,Descrição,SALDO",
    "REG_ANS;;DESCRICAO;VALOR",
    "REG_ANS;CONTA;conta;VALOR;VL_SALDO_FINAL",
]
_REGISTRY_HEADERS = [
    "REGISTRO_OPERADORA;CNPJ;Razao_Social;Modalidade;UF",
    'Registro ANS," cnpj ",Razão Social,Nome Social,uf',
    '"""REG_ANS""";CNPJ;NOME_SOCIAL;RAZAO_SOCIAL;CNPJ',
    "REG_ANS;CNPJ;REGISTRO_ANS;;UF",
    "CODIGO;CNPJ;RAZAO_SOCIAL;MODALIDADE;UF",
]
_MALFORMED_FILES = [
    b"",
    b"\r\n\n",
    b'A;B\n1;"open\n',
    b"A;B\n1;2\n1;2;3\n",
    b"<html>denied</html>",
]
_HREFS = [
    "../",
    "./",
    "?C=N&amp;O=D",
    "/root/",
    "a/",
    "a/",
    "b/",
    "../a/",
    "../../2024/",
    "gone/",
]
_HREFS += [
    "1T2024.zip",
    "1T2024.zip",
    "./2t24.ZIP",
    "2025_3_trimestre.zip",
    "1t202.zip",
    "#top",
]
_HREFS += [
    "3t_24.zip",
    "x&#47;4T2025.zip",
    "4T2025_b.zip",
    "https://two.example/2023/4T2025.zip",
]
_HREFS += ["1T2025.zip?x=1", ""]


def _generate_delimited_file(
    choice, header: str, pools: list[list], num_rows: int
) -> bytes:
    delimiter = ";" if ";" in header else ","
    lines = [header]
    for _ in range(num_rows):
        fields = [choice(pool) or "" for pool in pools][: choice([2, 9, 9, 9])]
        lines += [
            delimiter.join('"' + field.replace('"', '""') + '"' for field in fields)
        ]
        lines += choice([[], [], [""]])
    text = choice(["\n", "\r\n"]).join(lines)
    return text.encode(choice(["utf-8", "utf-8-sig", "latin-1"]), "replace")


def _generate_archives(choice) -> list[tuple]:
    pools = [REGISTRATIONS, ACCOUNTS, DESCRIPTIONS, BALANCES]
    files = [
        _generate_delimited_file(choice, header, pools, n)
        for header in _LEDGER_HEADERS
        for n in (0, 40)
    ]
    folders = ["", "", "sub/dir/"]
    contents = [
        make_zip(
            (choice(folders) + choice(SOURCES), choice(files * 2 + _MALFORMED_FILES))
            for _ in range(4)
        )
        for _ in range(12)
    ]
    uncompressed_zip = make_zip(
        [("1T2024.csv", files[1]), ("2T2024.csv", files[3])], zipfile.ZIP_STORED
    )
    contents += [
        b"",
        b"no archive",
        contents[0][:-30],
        make_zip([]),
        make_zip([("a.pdf", files[1])]),
    ]
    contents.append(uncompressed_zip.replace(b"REG_ANS;", b"REG_ANZ;", 1))
    names = ["1T2024.zip", "4T2025_B.zip"]
    names += [f"{index}.{choice(['zip', 'ZIP'])}" for index in range(len(contents))]
    return [
        (name, choice(TIMES[1:]), content) for name, content in zip(names, contents)
    ]


def _generate_downloads(choice) -> list[tuple]:
    pools = [REGISTRATIONS, TAX_IDS, NAMES, CATEGORIES, STATES]
    row_counts = (0, 10, 30)
    files = [
        _generate_delimited_file(choice, header, pools, n)
        for header in _REGISTRY_HEADERS
        for n in row_counts
    ]
    return [
        (f"registry_{index}.csv", choice(TIMES[1:]), content)
        for index, content in enumerate(files + _MALFORMED_FILES)
    ]


def _generate_pages(choice) -> list[tuple]:
    def render_links(hrefs: list[str]) -> str:
        tags = [
            '<a href="{}">',
            "<A class=x HREF='{}'>",
            '<a data-href="no/"\n href = "{}">',
        ]
        tags.append('<!-- <a href="{}"> -->')
        return "".join(
            choice(tags[:3] * 3 + tags).format(href) + "x</a>" for href in hrefs
        )

    year_hrefs = [
        "2023/",
        "2024/",
        "2024/",
        "2025/",
        "/2025/",
        "2022",
        "2021/",
        "20251/",
        "help/",
    ]
    pages = []
    for host in ("one", "two", "three"):
        root = f"https://{host}.example/"
        links = [choice(year_hrefs) for _ in range(8)] + ["https://two.example/2024/"]
        pages.append((root, True, render_links(links)))
        for year in ("2021", "2023", "2024", "2025", "help", "unlinked"):
            for folder in ("b/", "a/b/", *("a/" * depth for depth in range(11))):
                content = render_links([choice(_HREFS) for _ in range(8)] + ["a/"])
                pages.append(
                    (f"{root}{year}/{folder}", False, choice([content] * 12 + [None]))
                )
    return [
        *pages,
        ("https://dead.example/", True, None),
        ("https://bare.example/", True, "<p>"),
    ]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_rows(num_rows: int, *pools: list) -> list[tuple]:
        ids = rng.sample(range(num_rows * 3), num_rows)
        return [(row_id, *map(choice, pools)) for row_id in ids]

    archive_names = ["a.zip", "b.zip", "c.zip"]
    registry_dates = [f"20{year}-06-15" for year in range(10, 14)] * 3 + RAW_DATES[6:]
    cents = [
        1,
        2,
        50,
        10_000,
        10_001,
        12_345,
        99_999,
        100_001,
        2_500_000,
        987_654_321,
        0,
        -10_000,
    ]
    search_terms = [
        None,
        "",
        "a",
        "SAÚDE",
        "saude",
        "%",
        "_",
        "\\",
        "0001",
        " ",
        "😀",
        "missing",
        "/",
    ]
    search_terms += [
        "cooperativa de trabalho médico do ",
        "COOPERATIVA DE TRABALHO MÉDICO DO SUL",
    ]
    requests = generate_rows(
        300,
        TIMES[1:],
        ["list", "list", "list", "detail", "history", "statistics", "LIST"],
        TAX_IDS,
        search_terms,
        [None, 1, 1, 2, 3, 0, -1, 2**31 - 1],
        [None, 1, 2, 3, 10, 0, -5, 2**31 - 1],
    )
    return {
        "listing_pages": _generate_pages(choice),
        "filing_archives": _generate_archives(choice),
        "registry_files": _generate_downloads(choice),
        "ledger_lines": generate_rows(
            3000,
            *(
                archive_names,
                SOURCES,
                RAW_DATES,
                REGISTRATIONS + ["000001"] * 15,
                ACCOUNTS,
            ),
            *(DESCRIPTIONS, BALANCES, BALANCES, TIMES),
        ),
        "operator_registry": generate_rows(
            40,
            REGISTRATIONS,
            TAX_IDS,
            NAMES,
            NAMES,
            CATEGORIES,
            [None],
            STATES,
            registry_dates,
        ),
        "consolidated_lines": generate_rows(
            2000,
            TAX_IDS,
            NAMES,
            ["1", "2", "3", "4"] * 5 + [None, "", "0", "3T", "4.0", "43", "3T21"],
            ["2022", "2023"] * 10 + [None, "", "0", "23", "02023", "s/d", " 2022"],
            AMOUNTS,
        ),
        "dim_operadoras": [
            (
                cnpj,
                choice([*NAMES, "X" * 256]),
                choice(REGISTRATIONS),
                choice(CATEGORIES),
                choice(STATES),
            )
            for cnpj in dict.fromkeys([*TAX_IDS, make_tax_id(99)])
            if cnpj not in (None, VALID_IDS[5])
        ],
        "fact_despesas": generate_rows(
            1200,
            TAX_IDS + VALID_IDS[:1] * 20,
            [*QUARTERS[:5], *QUARTERS[6:], None, date(2021, 2, 15)],
            ["411000001", "421000001", "431000001", "4", "", None],
            [None, *(Decimal(amount).scaleb(-2) for amount in cents)],
        ),
        "api_requests": requests + requests[:40],
        "registry_changes": generate_rows(
            60,
            REGISTRATIONS,
            TAX_IDS,
            NAMES,
            CATEGORIES,
            STATES,
            registry_dates + RAW_DATES,
        ),
    }

"""Small edge-case datasets for every input table. All data, including the corrupt files, is synthetic."""

from itertools import cycle, product

from tests.builders import (
    make_archive,
    cnpj,
    make_company_rows,
    make_expense_rows,
    instant,
    make_listing_html,
    with_row_numbers,
    make_workbook,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EMOJI = "\N{HOSPITAL}"
FULLWIDTH_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"
ARABIC_DIGITS = "\N{ARABIC-INDIC DIGIT ONE}" * 14

NAMES = [
    "SAÚDE ALFA",
    "SAU\N{COMBINING ACUTE ACCENT}DE ALFA",
    "saúde alfa",
    ' BETA, "NORTE"; 100% ',
    "LINE\nBREAK\r\nTWICE\rOVER",
    "BACK\\SLASH_\\",
    "N/A",
    "",
    EMOJI * 255,
    FULLWIDTH_LETTER,
    "#[a-z]+ (SUL).",
    '"',
]
AMOUNTS = [
    *(
        "100.50",
        " 7 ",
        f"{NO_BREAK_SPACE}8.\t",
        ".5",
        "+1e2",
        "1.2345E+3",
        "15e-1",
        "0.005",
        "0.004",
        "-0.005",
        "-40",
        "0",
    ),
    *(
        "9999999999999.994",
        "9999999999999.995",
        "1e13",
        "1234,56",
        "1.234,567",
        "12.34,5",
        "-5,0",
        "1,",
        "1.234",
    ),
    *(
        "n/d",
        "NaN",
        "inf",
        "+Infinity",
        "-inf",
        "1d",
        "0x10",
        "1_000",
        "1 000",
        "1e",
        ".",
        ARABIC_DIGITS[:2],
        "",
        None,
    ),
]
DATES = [
    *(
        "2025-07-01",
        "2025-03-31T23:59:59",
        "2024-02-29 00:00:00",
        "2025-02-29",
        "2025-06-31",
        "2025-13-01",
    ),
    *(
        " 2025-07-01",
        "2025-07-01\n",
        "2025-7-1",
        "2025-07-01T24:00:00",
        "2025-07-01T10:00:00Z",
        "0000-01-01",
    ),
    *("01/07/2025", "", None),
]
YEARS = ["2019", "2020", "2030", "2031", "25", "2025.0", "9" * 11, "", None]
DESCRIPTIONS = [
    "Eventos",
    "provisão de SINISTROS",
    "two\nlines: evento",
    "Aluguel",
    "sinistralidade",
    NO_BREAK_SPACE,
    None,
]
FILERS = [
    "001",
    f"{NO_BREAK_SPACE}001\t",
    "002",
    "003",
    "004",
    "005",
    "006",
    "007",
    "1",
    "001.0",
    "nan",
    "NaN",
    " ",
    None,
]
PERIODS = [
    (2025, "3T"),
    (2025, "1T"),
    (None, None),
    (2025, None),
    (None, "3T"),
    (2019, "9T"),
    (2025, ""),
]
# Timestamps near midnight UTC, where a non-UTC session time zone could shift the date.
RECEIPT_TIMESTAMPS = [
    instant("2025-01-01T00:00:00"),
    instant("2024-12-31T23:59:59.999999"),
    instant("2025-03-01T02:00:00"),
]


def _make_ledger_lines() -> list[tuple]:
    cases = [
        *product(["001"], PERIODS[:1], ["Eventos"], AMOUNTS),
        *product(FILERS, PERIODS, ["Sinistro"], ["10.01", "2,50"]),
        *product(["002"], PERIODS[:2], DESCRIPTIONS, ["3"]),
    ]
    extra_fields = zip(
        cycle(DATES),
        cycle(["4111", "4112", "4621", "41", None]),
        cycle(RECEIPT_TIMESTAMPS),
    )
    lines = with_row_numbers(
        (*period, date, filer, account, description, "0", amount, received_at)
        for (filer, period, description, amount), (date, account, received_at) in zip(
            cases, extra_fields, strict=False
        )
    )
    exact_duplicates = lines[:3] + lines[:1]
    duplicates_with_new_ids = with_row_numbers(
        [line[1:] for line in (lines[0], lines[34], lines[40])], 1000
    )
    return lines + exact_duplicates + duplicates_with_new_ids


def _make_quarterly_expenses(
    company_id: int, name: str, amounts, first_quarter: int = 2020 * 4
) -> list[tuple]:
    quarterly_amounts = enumerate(amounts, first_quarter)
    return [
        (company_id, name, f"{quarter % 4 + 1}T{quarter // 4}", amount)
        for quarter, amount in quarterly_amounts
        if amount
    ]


_STATES = ["SP", "SP", "sp", "RJ", None, "SP", "SP", "MG", "SP", "SP", "RJ", "SP"]
_COMPANIES = [
    *make_company_rows(*with_row_numbers(zip(NAMES, _STATES, strict=True))),
    (13, cnpj(13), None, NAMES[0], None, "SP", None),
    (14, cnpj(14), "", "NO EXPENSES", "", "AC", instant("2024-01-01")),
]
_EXPENSES = make_expense_rows(
    (1, "ZETA, RENAMED", "2T2025", "300.00"),
    *_make_quarterly_expenses(
        1, NAMES[0], ["100.00", None, None, "150.00", "10.00", *[None] * 15, "20.00"]
    ),
    *_make_quarterly_expenses(2, NAMES[1], ["200.00", *[None] * 20, "600.00"]),
    *_make_quarterly_expenses(3, NAMES[2], ["50.00"] * 22),
    *_make_quarterly_expenses(4, NAMES[3], ["10.00"] * 15 + ["9000.00"]),
    *_make_quarterly_expenses(5, NAMES[4], ["2500000000.00", "3405000000.00"]),
    *_make_quarterly_expenses(6, NAMES[5], ["200.00", "199.99"]),
    *_make_quarterly_expenses(7, NAMES[6], ["0.01"], 2025 * 4),
    *_make_quarterly_expenses(8, NAMES[7], ["0.01", "0.02", None, "999994.97"]),
    *_make_quarterly_expenses(
        9, NAMES[8], ["900000000.00", "800000000.00", "700000000.01"], 2024 * 4 + 3
    ),
    *_make_quarterly_expenses(10, NAMES[9], ["5.00", "6.00", "5.00"]),
    # The last amount is exactly three standard deviations above the mean.
    *_make_quarterly_expenses(
        11, NAMES[10], ["8.00", "10.00", *["9.00"] * 4, *["10.00"] * 5, "16.00"]
    ),
    *_make_quarterly_expenses(12, NAMES[11], ["100.00", "300.00"]),
    *_make_quarterly_expenses(13, NAMES[0], ["100.00", "300.00"]),
)
_EXPENSES[1] = (*_EXPENSES[1][:-1], None)

_REGISTRY = [
    ("001", "00.000.001/0001-" + cnpj(1)[12:], NAMES[0], "Cooperativa", "SP"),
    ("001", cnpj(2), "A LATER ROW OF 001", None, "RJ"),
    (" 002\t", cnpj(2), "", "", ""),
    ("003", cnpj(1), NAMES[4], "N/A", None),
    ("004", None, "NO TAX ID", None, None),
    ("005", cnpj(5)[:13] + str(9 - int(cnpj(5)[13])), "WRONG SECOND DIGIT", None, "MG"),
    ("006", "0" * 14, "ALL ZEROS", None, "MG"),
    ("007", cnpj(7)[1:], "TOO SHORT", None, "MG"),
    (
        "008",
        cnpj(8)[:12] + str(9 - int(cnpj(8)[12])) + "0",
        "WRONG FIRST DIGIT",
        None,
        "MG",
    ),
    ("009", "0" * 14, NAMES[11], None, None),
    ("010", ARABIC_DIGITS, NAMES[5], None, None),
    (None, cnpj(11), NAMES[3], None, "SP"),
    (NO_BREAK_SPACE, f"CNPJ {cnpj(12)}", NAMES[4], NAMES[5], NAMES[11]),
]
_STAGED_COMPANIES = [
    (cnpj(1), "R1", None, "Cooperativa", "SP"),
    (cnpj(1), "R1", NAMES[0], "Cooperativa", "SP"),
    (cnpj(1), "R1", "A LATER ROW", "Cooperativa", "RJ"),
    (f" {cnpj(2)}", "padded", NAMES[1], None, "BA"),
    (cnpj(2), "R2", NAMES[1], None, "SP"),
    (cnpj(3), "R" * 51, "X" * 256, "M" * 101, "S"),
    (cnpj(4), "R" * 50, EMOJI * 255, "M" * 100, EMOJI * 2),
    (cnpj(5), "R5", NAMES[4], "Cooperativa", None),
    (cnpj(6), "", "", "", ""),
    (cnpj(7)[:13] + "\n", "R7", "LINE BREAK IN ID", None, None),
    (cnpj(20), None, "NEW", None, "PE"),
    (ARABIC_DIGITS, None, "OTHER DIGITS", None, None),
    (None, "R", "NO ID", None, "SP"),
    (None, "R", "NO ID", None, "SP"),
]
_STAGED_EXPENSES = [
    (cnpj(1), NAMES[0], "2T", "2025", "-1"),
    (cnpj(1), NAMES[0], "2T", " 2025\t", "300.004"),
    (cnpj(1), NAMES[2], "2T", "2025", "301"),
    (cnpj(1), None, "2T", "2025", "302"),
    (cnpj(2), NAMES[1], "2T", "+2025", "6e2"),
    (cnpj(3), NAMES[2], "2T", "2025", "51"),
    *((cnpj(2), NAMES[1], "3T", "2025", amount) for amount in AMOUNTS),
    *((cnpj(4), NAMES[3], "1T", year, "5") for year in YEARS),
    *(
        (cnpj(5), NAMES[4], quarter, "2026", "5")
        for quarter in ("4T", "5T", "3t", " 3T", "", None)
    ),
    *(
        (cnpj(20), name, "3T", "2025", "1.01")
        for name in (*NAMES, "X" * 256, "SAUDE ALF", "SAÚDE ALFAXYZ", "NA", None)
    ),
    (cnpj(20), "ONLY BAD AMOUNTS", "3T", "2025", "n/d"),
    (cnpj(20), "NEGATIVE", "3T", "2025", "-0.01"),
    (cnpj(20), "NEGATIVE", "4T", "2025", "-0.02"),
    (f"{cnpj(1)} ", NAMES[0], "3T", "2025", "9"),
    ("", NAMES[0], "3T", "2025", "9"),
    (None, NAMES[0], "3T", "2025", "9"),
    (None, None, None, None, None),
]
_CHANGE_REQUESTS = with_row_numbers(
    [
        ("delete", cnpj(3), None),
        ("DELETE", cnpj(4), None),
        ("delete", f"{cnpj(5)[:12]}-{cnpj(5)[12:]}", None),
        ("delete", None, None),
        (None, cnpj(6), cnpj(60)),
        ("rekey", cnpj(1), cnpj(30)),
        ("rekey", cnpj(1), cnpj(31)),
        *(
            ("rekey", cnpj(company_id), cnpj(company_id + 1))
            for company_id in range(31, 42)
        ),
        ("rekey", cnpj(2), cnpj(50)),
        ("rekey", cnpj(2), None),
        ("rekey", cnpj(4), cnpj(51)),
        ("rekey", cnpj(5), cnpj(51)),
        ("rekey", cnpj(6), cnpj(32)),
        ("rekey", cnpj(7), cnpj(8)),
        ("rekey", cnpj(8), cnpj(7)),
        ("rekey", cnpj(9), cnpj(7)),
        ("rekey", cnpj(10), cnpj(10)),
        ("rekey", cnpj(11), ARABIC_DIGITS),
        ("rekey", None, cnpj(52)),
    ]
)

_SEARCH_TERMS = [
    None,
    "",
    "%",
    "_",
    "_" * 14,
    "_" * 15,
    "SAÚDE",
    "saude",
    "sa_de",
    "a%a",
    "saúde alfa",
    "e_b",
]
_SEARCH_TERMS += [
    "\\",
    "_\\",
    "100%",
    "[a-z]+",
    "(sul).",
    ".",
    "\n",
    '"',
    EMOJI,
    f"{EMOJI}_{EMOJI}",
]
_SEARCH_TERMS += [cnpj(1), "0001", "alfa%000", "missing"]
_PAGINATION_PARAMS = [
    (None, None),
    (1, 1),
    (2, 3),
    (3, 10),
    (2**31 - 1, 100),
    (0, 10),
    (-(2**31), 10),
    (1, 0),
    (1, 101),
    (1, -1),
]
_LOOKUP_TAX_IDS = [
    cnpj(3),
    f"00.000.001/0001-{cnpj(1)[12:]}",
    cnpj(14),
    f" {cnpj(1)}",
    cnpj(99),
    "",
    None,
]
_REQUESTS = [
    *(
        ("list", None, term, uf, None, 100)
        for term, uf in product(_SEARCH_TERMS, [None, "sp"])
    ),
    *(
        ("list", None, None, uf, *pagination)
        for uf, pagination in product(["", "SP", "XX"], _PAGINATION_PARAMS)
    ),
    *(
        ("history", tax_id, None, None, *pagination)
        for tax_id, pagination in product(_LOOKUP_TAX_IDS, _PAGINATION_PARAMS)
    ),
    *(("detail", tax_id, None, None, 0, None) for tax_id in _LOOKUP_TAX_IDS * 2),
    ("stats", None, None, None, None, None),
]

HEADER = "REG_ANS;DESCRICAO;VL_SALDO_FINAL\n"
FILES = {
    "a/3T2025.csv": (
        f'{HEADER}001;Eventos;10.50\n\n 002 ;"sinistro; ""x""\r\ny";7\n003;Aluguel;1\n004;;2\n""\n;evento'
    ).encode(),
    "1T2024/2T2025.TXT": (
        "\r\nvalor_inicial| Registro ANS |descricao|vl_saldo_final\r\n1|001|Provisão de eventos|2\r\n"
    ).encode("latin-1"),
    "9T2025.csv": '"REG_ANS","A;B","VALOR"\n001,x,"1,5"\n002,a"b,3\n003,"a"b"c,4\n004,\r,5\n'.encode(
        "utf-8-sig"
    ),
    "3t2025.csv": "REG_ANS\tDescrição\tSALDO_FINAL\nnan\tAluguel\t5\n \n".encode(),
    "x_3T2025.txt": b"REG_ANS;;DESCRICAO;DESCRICAO;VALOR;\n001;;evento;aluguel;1;\n001;;aluguel;evento;2",
    "1T2025_marked_latin.csv": b"\xef\xbb\xbfDESCRICAO;REG_ANS;VALOR\naluguel \xe9;001;3\n",
    "long_record.csv": f"{HEADER}001;Eventos;1\n001;Eventos;1;\n".encode(),
    "unclosed.csv": f'{HEADER}001;Eventos;1\n001;"Eventos"";1\n'.encode(),
    "unclosed_header.csv": b'REG_ANS;"VALOR\n001;1\n',
    "one_column.csv": b'"a;b"\n1;2\n',
    "header_only.csv": HEADER.encode(),
    "no_key.csv": b"OPERADORA;VALOR\n1;2\n3;4\n5;6\n",
    "no_amount.csv": b"REG_ANS;MONTANTE\n1;2\n",
    "empty.csv": b"",
    "blank.csv": b"\xef\xbb\xbf\r\n\n",
    "3T2025.xlsx": make_workbook(
        [
            [],
            ["REG_ANS", None, "DESCRICAO", "VALOR"],
            ["001", "x", 'a,"evento"\n', "4"],
            [None] * 4 + ["y"],
        ]
    ),
    "one_column.XLSX": make_workbook([["REG_ANS;VALOR"], ["001;2"], [None, "beyond"]]),
    "empty.xlsx": make_workbook([]),
    "broken.xlsx": make_workbook([["REG_ANS", "VALOR"]])[:-40],
    "no_workbook.xlsx": make_archive({"note.txt": "x"}),
    "3T2025.xls": b"\xd0\xcf\x11\xe0",
    "3T2025.csv/notes.pdf": b"%PDF",
    "csv": HEADER.encode(),
}

_SITE = "https://one.example/files"
_OTHER_SITE = "https://two.example/files"
_LISTING_PAGES = [
    (
        _SITE,
        "root",
        make_listing_html(
            "2025/", "/2025", "2024/", "2023/", "2022/", "old/2030/", "1999/", "2031 "
        ),
    ),
    (
        f"{_SITE}/2025/",
        "year",
        make_listing_html(
            "3T2025.zip", "3T2025.zip.md5", "2T2025.zip", "1T2025.zip", "4T2025.ZIP"
        ),
    ),
    (f"{_SITE}/2024/", "year", None),
    (f"{_SITE}/2022/", "year", make_listing_html("4T2022.zip")),
    (_OTHER_SITE, "root", make_listing_html("2024")),
    (
        f"{_OTHER_SITE}/2024/",
        "year",
        make_listing_html("9T2025.zip", "1T2025.zip", "4T2024.zip", "./3T2024.zip"),
    ),
    ("https://three.example", "root", None),
    (
        "https://one.example/registry/",
        "registry",
        "<!--<a href=no.csv>-->" + make_listing_html("a.ods", "now.CSV", "old.csv"),
    ),
    (
        "https://two.example/registry/",
        "registry",
        make_listing_html("now.csv?x=1&amp;y=2"),
    ),
    ("https://three.example/registry/", "registry", make_listing_html("not_held.csv")),
    ("https://four.example/registry/", "registry", None),
]
_PATH_TRAVERSAL_ARCHIVE = make_archive(
    {"../2T2025 revisão.csv": f"{HEADER}001;evento;5\n003;evento;6"}
)
_NESTED_ARCHIVE = make_archive(
    {"1T2024.csv": f"{HEADER}001;evento;9", "in.zip": make_archive(FILES)}
)
_ARCHIVES = [
    (
        _SITE,
        "3T2025.zip",
        instant("2025-11-01"),
        make_archive({"folder/": "", **FILES}),
    ),
    (_SITE, "2T2025.zip", instant("2025-01-01"), _PATH_TRAVERSAL_ARCHIVE),
    (_SITE, "1T2024.zip", instant("2024-05-01"), _NESTED_ARCHIVE),
    (
        _OTHER_SITE,
        "1T2025.zip",
        instant("2024-12-31T23:59:59"),
        make_archive(FILES)[:-100],
    ),
    (_OTHER_SITE, "4T2024.zip", instant("2025-02-01"), make_archive({})),
    (_OTHER_SITE, "3T2024.zip", instant("2025-02-01"), b""),
]
_CSV_WITH_BOTH_KEYS = (
    "UF;REGISTRO_OPERADORA; Registro_ANS ;CNPJ;Razao_Social\n"
    f'SP;x;001;{cnpj(1)};"A, ""B""\r\n\\"\n\n'
    f"RJ;x;003;{cnpj(1)};N/A\n"
)
_CSV_WITH_ACCENT = f"Registro_ANS;CNPJ;Razao_Social\n001;{cnpj(9)};SAÚDE\n"
_CSV_WITH_SHORT_RECORD = (
    f"REGISTRO_OPERADORA;CNPJ;Razao_Social\n001;{cnpj(7)}\n002;{cnpj(2)}; C \n"
)
_REGISTRY_FILES = [
    ("https://one.example/registry/now.CSV", _CSV_WITH_BOTH_KEYS.encode("utf-8-sig")),
    ("https://one.example/registry/old.csv", _CSV_WITH_ACCENT.encode("latin-1")),
    ("https://two.example/registry/now.csv?x=1&y=2", _CSV_WITH_SHORT_RECORD.encode()),
    ("lower_case.csv", b"registro_ans;cnpj\n1;2\n"),
    ("no_cnpj.csv", b"Registro_ANS;UF\n1;SP\n"),
    ("long_record.csv", b"Registro_ANS;CNPJ\n1;2;3\n"),
    ("header_only.csv", b"Registro_ANS;CNPJ"),
    ("empty.csv", b""),
]

TABLES = {
    "listing_pages": _LISTING_PAGES,
    "filing_archives": with_row_numbers(_ARCHIVES),
    "filing_files": with_row_numbers(FILES.items()),
    "registry_files": _REGISTRY_FILES,
    "ledger_lines": _make_ledger_lines(),
    "balance_lines": [(*line[:3], *line[4:-1]) for line in _make_ledger_lines()],
    "registry_raw": with_row_numbers(_REGISTRY)[::-1],
    "staged_companies": with_row_numbers(_STAGED_COMPANIES, -3)[::-1],
    "staged_expenses": with_row_numbers(_STAGED_EXPENSES, 0)[::-1],
    "companies": _COMPANIES,
    "expenses": _EXPENSES,
    "company_changes": (_CHANGE_REQUESTS + _CHANGE_REQUESTS[5:8])[::-1],
    "api_requests": with_row_numbers(_REQUESTS),
}

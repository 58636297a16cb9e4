"""Row-by-row Python reference implementations of the file queries that cannot be expressed in SQL."""

import io
import re
import statistics
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from xml.dom import minidom

from tests.builders import read_table, with_check_digits


def round_to_cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_amount(text: str | None) -> Decimal | None:
    if text is None or not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    ):
        return None
    value = Decimal(text.strip())
    return (
        round_to_cents(value)
        if value.copy_abs() < Decimal("9999999999999.995")
        else None
    )


def extract_digits(text: str | None) -> str:
    return "".join(char for char in text or "" if char in "0123456789")


def is_valid_cnpj(text: str) -> bool:
    return (
        len(text) == 14 and len(set(text)) > 1 and with_check_digits(text[:12]) == text
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def nearest(text: str, labelled_texts) -> tuple:
    """Return the label and distance of the closest text within edit distance 2, or ``(None, None)``."""
    candidates = [
        (edit_distance(text, other), label)
        for other, label in labelled_texts
        if abs(len(other) - len(text)) <= 2
    ]
    distance, label = min(candidates, default=(3, None))
    return (label, distance) if distance <= 2 else (None, None)


def extract_links(html: str | None) -> list[str]:
    links = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                links.extend(
                    [value or "" for name, value in attrs if name == "href"][:1]
                )

    LinkParser().feed(html or "")
    return links


def expected_catalog(data_dir) -> list[tuple]:
    pages = read_table(data_dir, "listing_pages")
    links_by_url = {page["url"]: extract_links(page["html"]) for page in pages}
    rows = []
    for root in (page["url"] for page in pages if page["kind"] == "root"):
        years = {link.strip("/") for link in links_by_url[root]} & {
            str(year) for year in range(2000, 2100)
        }
        for year_url in (f"{root}/{year}/" for year in sorted(years)[-3:]):
            archives = (
                link
                for link in links_by_url.get(year_url, [])
                if re.match(r"[0-9]T20[0-9][0-9]\.zip", link)
            )
            rows += [
                (root, int(link[2:6]), link[:2], year_url + link) for link in archives
            ]
    return rows


def expected_latest_filings(data_dir) -> list[tuple]:
    by_site = defaultdict(list)
    for root, *rest in sorted(
        expected_catalog(data_dir), key=lambda row: (-row[1], -int(row[2][0]), row[3])
    ):
        by_site[root].append(rest)
    return [
        (root, pos, *row)
        for root, rows in by_site.items()
        for pos, row in enumerate(rows[:3], 1)
    ]


def expected_registry_links(data_dir) -> list[tuple]:
    return [
        (
            page["url"],
            next(
                (
                    page["url"] + link
                    for link in extract_links(page["html"])
                    if ".csv" in link.lower()
                ),
                None,
            ),
        )
        for page in read_table(data_dir, "listing_pages")
        if page["kind"] == "registry"
    ]


def members(content: bytes) -> list[tuple[str, bytes]] | None:
    """Return the name and content of each file in a ZIP archive, or ``None`` if it is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (entry.filename, archive.read(entry))
                for entry in archive.infolist()
                if not entry.is_dir()
            ]
    except (zipfile.BadZipFile, ValueError):
        return None


def decode(content: bytes) -> tuple[str, str]:
    try:
        return content.decode("utf-8-sig"), "UTF-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "ISO-8859-1"


def tokenize(text: str, separators: str) -> tuple[list[list], list[str], bool]:
    """Scan delimited text and return its records, the header's separators, and whether a quote is unclosed."""
    records = []
    header_separators = []
    fields = []
    value = ""
    state = "start"
    for char in [*re.findall(r"(?s)\r\n|.", text), ""]:
        if state == "quoted" and char:
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"' and state != "bare":
            state, value = "quoted", value + '"' * (state == "closed")
        elif char in ("\n", "\r\n", ""):
            if fields or state != "start":
                records.append([*fields, value or None])
            fields = []
            value = ""
            state = "start" if char else state
        elif char in separators:
            header_separators += [] if records else [char]
            fields = [*fields, value or None]
            value = ""
            state = "start"
        else:
            state, value = "bare", value + char
    return records, header_separators, state == "quoted"


def detect_separator(text: str) -> str | None:
    header_separators = tokenize(text, ";,|\t")[1]
    return next(
        (separator for separator in ";,|\t" if separator in header_separators), None
    )


def parse_delimited(text: str, separator: str | None) -> list[list] | None:
    """Return the header and null-padded records, or ``None`` if the text cannot be parsed."""
    records, _, has_unclosed_quote = tokenize(text, separator or "")
    if (
        not separator
        or not records
        or has_unclosed_quote
        or max(map(len, records)) > len(records[0])
    ):
        return None
    return [record + [None] * (len(records[0]) - len(record)) for record in records]


def parse_workbook(content: bytes) -> list[list] | None:
    parts = dict(members(content) or [])
    if "xl/workbook.xml" not in parts:
        return None

    def find_elements(part, tag):
        return minidom.parseString(parts.get(part, "<none/>")).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            node.data
            for inner in element.getElementsByTagName(tag)
            for node in inner.childNodes
        )

    first_sheet_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = []
    for row in find_elements("xl/" + target.removeprefix("/xl/"), "row"):
        values = [None] * 26
        for cell in row.getElementsByTagName("c"):
            value = (
                shared_strings[int(get_text(cell, "v"))]
                if cell.getAttribute("t") == "s"
                else get_text(cell, "t") + get_text(cell, "v")
            )
            values[ord(cell.getAttribute("r")[0]) - ord("A")] = value or None
        rows += [values] if any(values) else []
    width = (
        max((i for i, value in enumerate(rows[0], 1) if value), default=0)
        if rows
        else 0
    )
    return [row[:width] for row in rows] or None


def parse_table(path: str, content: bytes) -> list[list] | None:
    if path.lower().endswith((".csv", ".txt")):
        text = decode(content)[0]
        return parse_delimited(text, detect_separator(text))
    return parse_workbook(content) if path.lower().endswith(".xlsx") else None


def resolve_header_columns(header: list) -> tuple:
    """Return the normalized column names and the indices of the key, amount and description columns."""
    names = [name and name.strip().upper() for name in header]

    def find_index(predicate):
        return next(
            (i for i, name in enumerate(names) if name and predicate(name)), None
        )

    return (
        names,
        find_index(lambda name: "REG" in name and "ANS" in name),
        find_index(lambda name: "SALDO_FINAL" in name or "VALOR" in name),
        find_index(lambda name: name == "DESCRICAO"),
    )


def extract_claims(path: str, content: bytes) -> tuple[str, int, int, list[tuple]]:
    """Return a file's status, the counts of records read and matched, and its claim lines."""
    table = parse_table(path, content)
    if table is None:
        return (
            (
                "unreadable"
                if path.lower().endswith((".csv", ".txt", ".xlsx", ".xls"))
                else "ignored"
            ),
            0,
            0,
            [],
        )
    _, key_idx, amount_idx, desc_idx = resolve_header_columns(table[0])
    matched = [
        row
        for row in table[1:]
        if desc_idx is None
        or re.search("EVENTO|SINISTRO", (row[desc_idx] or "").upper())
    ]
    status = (
        "no_claims"
        if not matched
        else (
            "no_key" if key_idx is None else "no_amount" if amount_idx is None else "ok"
        )
    )
    file_name = path.split("/")[-1]
    period = (
        (file_name[:2], int(file_name[2:6]))
        if re.match("[0-9]T[0-9]{4}", file_name)
        else (None, None)
    )
    lines = [
        (
            row[key_idx] and row[key_idx].strip(),
            *period,
            row[amount_idx],
            "" if desc_idx is None else row[desc_idx],
        )
        for row in (matched if status == "ok" else [])
    ]
    return status, len(table) - 1, len(matched), lines


def extract_archive_lines(content: bytes) -> list[tuple]:
    return [
        line for member in members(content) or [] for line in extract_claims(*member)[3]
    ]


def group_claim_amounts(archives: list[dict]) -> dict[tuple, list[Decimal]]:
    """Group positive claim amounts by filer, year and quarter, skipping lines without a filer."""
    amounts = defaultdict(list)
    for archive in archives:
        for filer, quarter, year, raw_amount, _ in extract_archive_lines(
            archive["file_bytes"]
        ):
            if filer not in (None, "", "nan") and (parse_amount(raw_amount) or 0) > 0:
                amounts[filer, year, quarter].append(parse_amount(raw_amount))
    return amounts


def expected_registry_rows(data_dir) -> list[tuple]:
    rows = []
    for file in read_table(data_dir, "registry_files"):
        text, encoding = decode(file["file_bytes"])
        header, *records = parse_delimited(text, ";") or [[]]
        names = [name and name.strip() for name in header]
        key = "Registro_ANS" if "Registro_ANS" in names else "REGISTRO_OPERADORA"
        if encoding == "UTF-8" and {key, "CNPJ"} <= set(names):
            for row_no, record in enumerate(records, 1):
                values = dict(zip(names, record, strict=True))
                rows.append(
                    (
                        file["url"],
                        row_no,
                        *map(
                            values.get,
                            (key, "CNPJ", "Razao_Social", "Modalidade", "UF"),
                        ),
                    )
                )
    return sorted(rows, key=lambda row: row[:2])


def run_reference_etl(data_dir) -> tuple[list[tuple], dict[str, tuple]]:
    """Return the consolidated expense rows and the conformed registry keyed by tax ID."""
    latest_filings = {
        (root, f"{quarter}{year}.zip")
        for root, _, year, quarter, _ in expected_latest_filings(data_dir)
    }
    archives = [
        row
        for row in read_table(data_dir, "filing_archives")
        if (row["root_url"], row["file_name"]) in latest_filings
    ]
    registry_urls = {url for _, url in expected_registry_links(data_dir)}
    by_filer, companies = {}, {}
    for url, _, filer, tax_id, name, modality, uf in expected_registry_rows(data_dir):
        if url in registry_urls:
            filer = (filer or "").strip() or None
            by_filer.setdefault(filer, (extract_digits(tax_id), name))
            companies.setdefault(extract_digits(tax_id), (filer, name, modality, uf))
    expenses = [
        (*by_filer[filer], quarter, year, sum(amounts))
        for (filer, year, quarter), amounts in group_claim_amounts(archives).items()
        if filer in by_filer and is_valid_cnpj(by_filer[filer][0])
    ]
    return expenses, {
        tax_id: row for tax_id, row in companies.items() if len(tax_id) == 14
    }


def expected_aggregated_export(data_dir) -> list[tuple]:
    expenses, companies = run_reference_etl(data_dir)
    groups = defaultdict(list)
    for tax_id, name, _, _, value in expenses:
        groups[name, companies[tax_id][3]].append(value)

    def sample_stddev(values):
        return float(statistics.stdev(values)) if len(values) > 1 else 0.0

    return [
        (
            *key,
            sum(values),
            round_to_cents(statistics.mean(values)),
            sample_stddev(values),
            len(values),
        )
        for key, values in groups.items()
        if None not in key
    ]


def expected_dashboard_states(data_dir) -> list[tuple]:
    expenses, companies = run_reference_etl(data_dir)
    states = {
        tax_id: uf
        for tax_id, (filer, name, modality, uf) in companies.items()
        if name
        and len(name) <= 255
        and len(filer or "") <= 50
        and len(modality or "") <= 100
        and len(uf or "..") == 2
    }
    loaded = defaultdict(Decimal)
    for tax_id, name, quarter, year, value in expenses:
        in_range = (
            quarter in ("1T", "2T", "3T", "4T")
            and 2020 <= year <= 2030
            and value < 10**13
        )
        if tax_id in states and name and len(name) <= 255 and in_range:
            loaded[tax_id, year, quarter] = max(loaded[tax_id, year, quarter], value)
    by_state = defaultdict(lambda: defaultdict(Decimal))
    for (tax_id, _, _), value in loaded.items():
        by_state[states[tax_id]][tax_id] += value
    return [
        (
            uf,
            sum(totals.values()),
            len(totals),
            float(round_to_cents(100 * sum(totals.values()) / sum(loaded.values()))),
        )
        for uf, totals in by_state.items()
        if uf is not None
    ]

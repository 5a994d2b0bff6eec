"""Naive reference implementations of the file and portal jobs, for results SQL cannot express."""

import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urljoin

from quarterbook.operators.ingest import LEDGER_ALIASES
from quarterbook.sources.registry_files import REGISTRY_HEADERS


class ParsedFile(NamedTuple):
    encoding: str
    delimiter: str
    header: list
    records: list


class ArchiveMember(NamedTuple):
    archive: str
    path: str
    landed_at: datetime
    status: str
    content: bytes | None = None
    parsed: ParsedFile | None = None


def _iter_records(text: str, delimiter: str):
    """Parse records character by character. An unclosed quote appends ``...`` to the last record."""
    record, field, in_field, pos = [], "", False, 0
    while pos < len(text):
        if text[pos] == '"' and not in_field:
            pos, in_field = pos + 1, True
            while text[pos : pos + 1] != '"' or text[pos : pos + 2] == '""':
                if pos >= len(text):
                    yield [*record, ...]
                    return
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
        elif text[pos] == delimiter:
            record = [*record, field or None]
            field = ""
            in_field = False
        elif text[pos] == "\n":
            if record or in_field:
                yield [*record, field or None]
            record, field, in_field = [], "", False
        elif text[pos : pos + 2] != "\r\n":
            field, in_field = field + text[pos], True
        pos += 1
    if record or in_field:
        yield [*record, field or None]


def parse_file(content: bytes) -> ParsedFile | None:
    content = content.removeprefix(b"\xef\xbb\xbf")
    is_utf8 = content.decode(errors="replace").encode() == content
    encoding = "UTF-8" if is_utf8 else "ISO-8859-1"
    text = content.decode(encoding)
    delimiter = ";" if len(next(_iter_records(text, ";"), [])) > 1 else ","
    rows = list(_iter_records(text, delimiter))
    if not rows or ... in rows[-1] or max(map(len, rows)) > len(rows[0]):
        return None
    header, *records = rows
    padded_records = [
        record + [None] * (len(header) - len(record)) for record in records
    ]
    return ParsedFile(encoding, delimiter, header, padded_records)


def extract_members(archives: list[tuple]) -> list[ArchiveMember]:
    members = []
    for name, landed_at, content in archives:
        if not zipfile.is_zipfile(io.BytesIO(content)):
            members.append(ArchiveMember(name, "", landed_at, "bad_archive"))
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        for path in set(archive.namelist()):
            if path[-4:].lower() in (".csv", ".txt"):
                try:
                    data = archive.read(path)
                except zipfile.BadZipFile:
                    data = b""
                parsed = parse_file(data)
                status = "ok" if parsed else "failed"
                members.append(
                    ArchiveMember(name, path, landed_at, status, data, parsed)
                )
    return members


def parse_decimal_amount(text: str) -> Decimal | None:
    text = text.strip(" \t\n\r\v\f")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if Decimal(text).copy_abs() >= Decimal("9999999999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=40)) + 0


def parse_brazilian_amount(text: str | None) -> Decimal | None:
    if text is None:
        return None
    return parse_decimal_amount(text.replace(".", "").replace(",", ".")) or Decimal(0)


def compute_ingested_lines(archives: list[tuple]) -> list[tuple]:
    lines = []
    for member in extract_members(archives):
        if not member.parsed:
            continue
        column_names = [(field or "").strip().upper() for field in member.parsed.header]
        has_account_column = bool(
            set(column_names) & set(LEDGER_ALIASES["cd_conta_contabil"])
        )
        for record_no, record in enumerate(member.parsed.records, 1):
            fields = [
                (name, field) for name, field in zip(column_names, record) if field
            ]
            _, registration, account, description, balance = (
                next(
                    (
                        field
                        for alias in aliases
                        for name, field in fields
                        if name == alias
                    ),
                    None,
                )
                for aliases in LEDGER_ALIASES.values()
            )
            if not has_account_column or (account or "").startswith("4"):
                values = (
                    registration,
                    account,
                    description,
                    parse_brazilian_amount(balance),
                )
                file_name = member.path.split("/")[-1]
                lines.append(
                    (member.archive, member.path, record_no, *values, file_name)
                )
    return lines


def parse_registry_records(downloads: list[tuple]) -> list[tuple]:
    rows = []
    for file_name, _, content in downloads:
        parsed = parse_file(content)
        header = parsed.header if parsed else []
        column_names = [
            (field or "").replace('"', "").strip().upper() for field in header
        ]
        header_aliases = dict(REGISTRY_HEADERS)
        header_aliases["razao_social"] += tuple(
            name for name in column_names if "SOCIAL" in name
        )
        column_indexes = [
            next(
                (column_names.index(name) for name in aliases if name in column_names),
                None,
            )
            for aliases in header_aliases.values()
        ]
        if None in column_indexes[:2]:
            rows.append((file_name, 0, "rejected", *[None] * 5))
            continue
        for record_no, record in enumerate(parsed.records, 1):
            fields = [
                None if index is None else record[index] for index in column_indexes
            ]
            rows.append((file_name, record_no, "ok", *fields))
    return rows


def extract_hrefs(html: str | None) -> list[str]:
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            values = [value or "" for name, value in attrs if name == "href"]
            hrefs.extend(values[:1] if tag == "a" else [])

    AnchorParser().feed(html or "")
    return hrefs


class PortalCrawler:
    def __init__(self, pages: list[tuple]):
        self.roots = sorted(url for url, is_root, _ in pages if is_root)
        self.links = defaultdict(list)
        self.years = defaultdict(list)
        for url, is_root, html in pages:
            for link_no, href in enumerate(extract_hrefs(html), 1):
                if is_root and re.fullmatch("[0-9]{4}", href.strip("/")):
                    self.years[url].append((int(href.strip("/")), urljoin(url, href)))
                if href not in ("../", "./") and href[:1] not in ("?", "/"):
                    kinds = {
                        "archive": href[-4:].lower() == ".zip",
                        "directory": href[-1:] == "/",
                    }
                    kind = next(filter(kinds.get, kinds), "ignored")
                    self.links[url].append((link_no, href, urljoin(url, href), kind))

    def finds(self, url: str, depth: int = 0):
        """Yield the depth, year, quarter, file name and URL of each archive, in depth-first order."""
        for _, href, target, kind in self.links.get(url, []):
            if kind == "directory" and depth < 2:
                yield from self.finds(target, depth + 1)
            elif kind != "archive":
                continue
            elif short_match := re.search("([0-9])t([0-9]{2,4})", href.lower()):
                year = int("20" * (len(short_match[2]) < 4) + short_match[2])
                yield depth, year, int(short_match[1]), href, target
            elif long_match := re.search("([0-9]{4})_([0-9])_trim", href.lower()):
                yield depth, int(long_match[1]), int(long_match[2]), href, target

    def nearest_roots(self) -> dict[str, tuple[int, str]]:
        nearest = {root: (0, root) for root in self.roots}
        queue = list(self.roots)
        for url in queue:
            hops, root = nearest[url]
            directory_urls = [
                link[2] for link in self.links.get(url, []) if link[3] == "directory"
            ]
            for target in directory_urls + [
                target for _, target in self.years.get(url, [])
            ]:
                if target not in nearest:
                    nearest[target] = hops + 1, root
                    queue.append(target)
        return nearest

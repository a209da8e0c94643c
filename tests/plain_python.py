"""Naive reference implementations of file parsing, list splitting and grouping for Spark tests."""

import csv
import io
import re
import unicodedata
from dataclasses import dataclass

import pyarrow.parquet as pq

from normalform.functions.csv_syntax import MISSING_TOKENS
from tests import made_up

REQUIRED_COLUMNS = {
    "titles": made_up.TITLES_HEADER.split(","),
    "retail": made_up.RETAIL_HEADER.split(","),
    "clinical": made_up.CLINICAL_HEADER.split(","),
}
INTEGER = r"-?[0-9]{1,18}"
NUMBER = INTEGER + r"(\.[0-9]+)?"
BOOLEAN = "True|TRUE|true|False|FALSE|false"
COLUMN_PATTERNS = {
    "titles": {"release_year": NUMBER},
    "retail": {"Quantity": INTEGER, "UnitPrice": NUMBER, "CustomerID": NUMBER},
    "clinical": {},
}


@dataclass
class ParsedCsvFile:
    file_id: int
    dataset: str
    content: bytes

    def __post_init__(self):
        try:
            self.encoding, self.text = "UTF-8", self.content.decode("utf-8-sig")
        except UnicodeDecodeError:
            self.encoding, self.text = "ISO-8859-1", self.content.decode("latin-1")
        header, *records = [
            r for r in csv.reader(io.StringIO(self.text, newline="")) if r
        ] or [[]]
        header = [name or f"Unnamed: {i}" for i, name in enumerate(header)]
        self.header = [
            f"{name}.{header[:i].count(name)}" if name in header[:i] else name
            for i, name in enumerate(header)
        ]
        self.records = dict(enumerate(records, start=1))
        self.missing = sorted(
            set(REQUIRED_COLUMNS.get(self.dataset, [])) - set(self.header)
        )
        self.usable = self.dataset in REQUIRED_COLUMNS and not self.missing

    def cells(self):
        """Return {record_no: {column: text or None}}, skipping records with too many fields."""
        return {
            record_no: {
                name: None if text in MISSING_TOKENS else text
                for name, text in zip(self.header, fields + [""] * len(self.header))
            }
            for record_no, fields in self.records.items()
            if len(fields) <= len(self.header)
        }

    def bad(self):
        """Return the first error in each invalid record as {record_no: (reason, column, value)}."""
        cells, errors = self.cells(), {}
        for record_no in self.records if self.usable else ():
            if record_no not in cells:
                errors[record_no] = ("overlong", None, None)
            for name, text in cells.get(record_no, {}).items():
                pattern = COLUMN_PATTERNS[self.dataset].get(name)
                if pattern and text is not None and not re.fullmatch(pattern, text):
                    errors.setdefault(record_no, ("bad_number", name, text))
        return errors

    def good(self):
        errors = self.bad()
        return {
            record_no: row
            for record_no, row in self.cells().items()
            if self.usable and record_no not in errors
        }


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def files(data_dir, dataset=None):
    rows = sorted(table(data_dir, "raw_files"), key=lambda row: row["file_id"])
    parsed_files = [
        ParsedCsvFile(row["file_id"], row["dataset"], row["content"]) for row in rows
    ]
    return [file for file in parsed_files if dataset in (None, file.dataset)]


def good_records(data_dir, dataset):
    return [row for file in files(data_dir, dataset) for row in file.good().values()]


def inferred_type(texts):
    values = [text for text in texts if text is not None]
    for type_name, pattern in {
        "long": INTEGER,
        "double": NUMBER,
        "boolean": BOOLEAN,
    }.items():
        if all(re.fullmatch(pattern, value) for value in values):
            return type_name if values else "double"
    return "string"


def whole(text):
    return None if text is None else int(text.split(".")[0])


def items(cell):
    return [] if cell in (None, "N/A") else [item.strip() for item in cell.split(", ")]


def folded(text):
    unaccented = "".join(
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    )
    return re.sub(r"\s+", " ", unaccented.upper())


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {}
    for a, b in edges:
        small, large = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            components |= dict.fromkeys(small, large)
    return components

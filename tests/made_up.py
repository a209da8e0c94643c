"""Synthetic input tables for the tests, including corrupted text and malformed files."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from normalform.sources.tables import STREAM_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

SCHEMAS = STREAM_SCHEMAS | {
    "stored_actors": "actor_id bigint, actor_name string",
    "stored_show_actors": "show_id string, actor_id bigint",
    "stored_customers": "customer_id bigint, country string",
    "stored_products": "stock_code string, description string",
    "stored_invoices": (
        "invoice_no string, customer_id bigint, invoice_day date, invoice_time string"
    ),
    "stored_details": (
        "invoice_no string, stock_code string, quantity int, unit_price decimal(10,2)"
    ),
    "stored_patients": "patient_id bigint, gender string, ethnicity string",
}

TITLES_HEADER = (
    "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,"
    "description"
)
RETAIL_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
CLINICAL_HEADER = "encounter_id,patient_id,gender,ethnicity,icu_id"

TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "NULL",
    "a",
    "A",
    " a\t",
    "O'Hara",
    'say "hi"',
    '"',
    "a,b",
    "a, b",
]
TEXTS += [
    "line\nbreak",
    "cr\r\nlf",
    "back\\slash\\",
    "\\N",
    "#1",
    "é",
    "\uff5e",
    "𠇛",
    "x" * 501,
]
NAMES = [
    "",
    "N/A",
    "Zoe",
    "zoe",
    "Zoë",
    "Zoe\u0308",
    "Zo",
    "Zoey",
    "Joe",
    "Zeo",
    " Zoe\u3000",
    "Z",
]
NAMES += [
    "Ann Lee",
    "Ann  Lee",
    "ANN\xa0LEE",
    "Strauß",
    "STRAUSS",
    "Peru,",
    "𠇛e",
    "\uff5ee",
]
NAMES += ["\x1f", "q" * 600, "q" * 599, "q" * 300 + "r" + "q" * 299, "q" * 598 + "rr"]
SHOW_IDS = [None, "", "S1", "s1 ", "x" * 21, *(f"s{i}" for i in range(40))]
CODES = [None, "", "10", "9", "a", "A", "a ", "k" * 50, "k" * 51, "𠇛" * 50]
INVOICES = [None, "", "C1", "C2", "c3", "A1", "i" * 51, *map(str, range(12))]
TIMESTAMP_STRINGS = [
    None,
    "",
    "1/2/2024 3:04",
    "01/02/2024 03:04",
    "2024-01-02 03:04:00",
    "2/29/2024 0:00",
]
TIMESTAMP_STRINGS += [
    "3/10/2024 2:30",
    "2024-11-03 01:30:59",
    "12/31/2024 23:59",
    "2/30/2024 1:00",
]
TIMESTAMP_STRINGS += [
    "1/2/2024 24:00",
    "1/2/24 3:04",
    "1/2/2024 3:04\n",
    "2024-1-2 03:04:00",
    "soon",
]
TIMESTAMP_STRINGS += ["2024-01-02 03:04:60", "2024-01-02T03:04:00", "1/1/1500 1:00"]
PRICES = [
    None,
    nan,
    0.0,
    -0.0,
    1.005,
    -1.005,
    2.5,
    0.0049995,
    0.01,
    99999999.995,
    1e30,
    inf,
]


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts (missing columns become null) or complete tuples."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, **tables):
    """Write every table to `data_dir` as Parquet and return the path. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def add_row_numbers(rows):
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows, start=1)]


def make_raw_file_rows(*files):
    """Build raw_files rows from (dataset, content) pairs."""
    arrival_time = datetime(2025, 4, 1)
    return [
        (
            i,
            dataset,
            f"{i}.csv",
            arrival_time,
            body.encode() if isinstance(body, str) else body,
        )
        for i, (dataset, body) in enumerate(files, start=1)
    ]


def generate_edge_case_tables(seed=1):
    """Generate every table by sampling small pools of edge-case values, so collisions are common."""
    rng = random.Random(seed)

    def generate_rows(count, **choices):
        rows = [
            {name: rng.choice(choices[name]) for name in choices} for _ in range(count)
        ]
        rows += rng.sample(rows, count // 5)
        row_nos = rng.sample(range(-5, 3 * len(rows)), len(rows))
        return [{"row_no": row_no, **row} for row_no, row in zip(row_nos, rows)]

    def generate_keyed_rows(keys, *choices):
        return [(*key, *map(rng.choice, choices)) for key in keys if rng.random() < 0.6]

    name_lists = [
        None,
        "N/A",
        *(", ".join(rng.choices(NAMES, k=rng.randint(1, 5))) for _ in range(40)),
    ]
    ids = [None, 0, -1, 2**40, *range(1, 8)]
    labels = [None, "", "N/A", "F", "f", "O'Hara, Jr"]
    readings = [None, nan, 0.0, 36.6, 37.0, 98.6, -4.25, 120.0]
    icu_choices = {
        name: {"bigint": ids, "string": labels, "double": readings}[data_type]
        for name, data_type in map(str.split, SCHEMAS["icu_rows"].split(", ")[1:])
    }
    days = [None, date(2023, 12, 31), date(2024, 3, 1)]
    codes = CODES[1:]
    invoices = INVOICES[1:]
    shows = [*SHOW_IDS[1:20], "gone"]
    return {
        "raw_files": _generate_edge_case_files(rng, name_lists),
        "title_rows": generate_rows(
            80,
            **dict.fromkeys(["show_type", "title", "rating", "description"], TEXTS),
            **dict.fromkeys(
                ["director", "cast_list", "country", "listed_in"], name_lists
            ),
            show_id=SHOW_IDS,
            release_year=[None, 0, 1999, 2020, -5, 2**33],
            date_added=[
                None,
                "",
                "N/A",
                " May 1, 2020\xa0",
                "May 01, 2020",
                "may 1, 2020",
            ]
            + ["February 30, 2020", "Sep 1, 2020", "May  1, 2020", "May 1, 20"],
            duration=[
                None,
                " ",
                "90 min",
                "\t007 min",
                "1 Season",
                "2 Seasons",
                "1234567 min",
            ]
            + ["٣ min", "90 Min"],
        ),
        "retail_rows": generate_rows(
            600,
            invoice_no=INVOICES,
            stock_code=CODES,
            description=TEXTS,
            quantity=[None, 0, 1, 2, 5, -1, -3, 2**31 - 1, -(2**31)],
            invoice_date=TIMESTAMP_STRINGS,
            unit_price=PRICES + PRICES[:9] * 3,
            customer_id=[None, 0, 1, 2, 2**40],
            country=[None, "", "Unknown", "Peru", "Peru", "Peru", "peru", "c" * 101],
        ),
        "icu_rows": generate_rows(
            100,
            **icu_choices
            | {"encounter_id": [None, *range(50)], "h1_resp_min": [None, nan]},
        ),
        "stored_actors": generate_keyed_rows(zip(range(-2, 40)), [None, *NAMES]),
        "stored_show_actors": generate_keyed_rows(
            (s, a) for s in shows for a in rng.sample(range(-2, 45), 5)
        ),
        "stored_customers": generate_keyed_rows(
            zip(range(6)), [None, "Unknown", "Peru"]
        ),
        "stored_products": generate_keyed_rows(zip(codes), TEXTS),
        "stored_invoices": generate_keyed_rows(
            zip(invoices), ids, days, [None, "08:00:00", "9"]
        ),
        "stored_details": generate_keyed_rows(
            ((invoice, code) for invoice in invoices for code in codes),
            [None, 3, -2, 2**31 - 1],
            [None, Decimal("1.10"), Decimal("99999999.99")],
        ),
        "stored_patients": generate_keyed_rows(zip(range(12)), labels, labels),
    }


def _generate_edge_case_files(rng, name_lists):
    numbers = ["", "NA", "7", "7.0", "007", "-3", "1.005", "2.50", "2.5", "9" * 18] * 3
    numbers += ["1e3", " 7", "+7", "7.", "1" * 19, "7\n"]
    keys = ["", "1", "2", "3", "4", "5", "6"]
    choices_by_column = {
        **dict.fromkeys(["director", "cast", "country", "listed_in"], name_lists),
        **dict.fromkeys(["release_year", "UnitPrice", "CustomerID"], numbers),
        **dict.fromkeys(
            ["encounter_id", "patient_id", "icu_id", "Age (y)", "h1_rate"], keys
        ),
        **dict.fromkeys(
            ["d1_temp", "d1_Temp", "apache_3j_diagnosis"], ["", "nan", "36.6", "37"]
        ),
        "show_id": SHOW_IDS,
        "InvoiceNo": INVOICES[:8],
        "StockCode": CODES,
        "InvoiceDate": TIMESTAMP_STRINGS,
        "Quantity": ["", "1", "2", "-3", "9" * 18] * 4 + ["1.0"],
        "flag": ["", "True", "false"],
        "void": ["", "null"],
    }
    extras = [
        "",
        "",
        "note",
        "note",
        "Note!",
        "#",
        "Unnamed: 0",
        "Año-2",
        "a_ b",
        "flag",
        "void",
    ]
    clinical_extras = [
        "",
        "Age (y)",
        "h1_rate",
        "d1_temp",
        "d1_Temp",
        "D1_temp",
        "flag",
        "void",
        "bmi",
    ]
    clinical_extras += [
        "apache_3j_diagnosis",
        "apache_3j_bodysystem",
        "icu_type",
        "order",
        "2nd.try",
    ]
    layouts = [
        ("titles", TITLES_HEADER, extras),
        ("retail", RETAIL_HEADER, extras),
        ("clinical", CLINICAL_HEADER, clinical_extras),
    ]

    files = [
        ("retail", b""),
        ("titles", "\ufeff"),
        ("other", '\r\n\na\n""\n \n'),
        ("other", b""),
    ]
    files += [
        ("retail", RETAIL_HEADER),
        ("titles", b"\xef\xbb\xbfshow_id,caf\xe9\n\xc3\xa9,\x85"),
    ]
    for dataset, required, optional in layouts * 7:
        header = required.split(",") + rng.sample(optional, rng.randint(0, 7))
        rng.shuffle(header)
        header = header[rng.random() < 0.15 :]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(rng.randint(1, 25)):
            record = [rng.choice(choices_by_column.get(name, TEXTS)) for name in header]
            writer.writerow(rng.choice([record] * 9 + [record[:3], [*record, ""], []]))
        content = buffer.getvalue().encode()
        with_bom = b"\xef\xbb\xbf" + content
        unterminated = content.rstrip(b"\r\n")
        invalid_utf8 = content.replace(b"Hara", b"H\xe4ra", 1)
        files.append(
            (dataset, rng.choice([content, with_bom, unterminated, invalid_utf8]))
        )
    return make_raw_file_rows(*files, *files[::3], ("other", files[-1][1]))

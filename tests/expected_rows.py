"""Pure-Python reference results, named after their queries, for logic that SQL cannot express."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from normalform.plans.titles import model
from tests import plain_python as plain


def csv_scan_cells(data_dir):
    return [
        (file.file_id, record_no, column_no, name, cell)
        for file in plain.files(data_dir)
        for record_no, row in file.cells().items()
        for column_no, (name, cell) in enumerate(row.items(), start=1)
    ]


def csv_infer_schema(data_dir):
    expected = []
    for file in plain.files(data_dir):
        rows = file.cells().values()
        for column_no, name in enumerate(file.header, start=1):
            cells = [row[name] for row in rows]
            counts = len(cells) - cells.count(None), cells.count(None)
            expected.append(
                (file.file_id, column_no, name, plain.inferred_type(cells), *counts)
            )
    return expected


def csv_encoding_fallback(data_dir):
    return [(f.file_id, f.encoding, len(f.text), f.text) for f in plain.files(data_dir)]


def csv_file_check(data_dir):
    expected = []
    for file in plain.files(data_dir):
        num_columns, field_counts = len(file.header), [
            len(fields) for fields in file.records.values()
        ]
        stats = (
            num_columns,
            len(field_counts),
            sum(n < num_columns for n in field_counts),
            sum(n > num_columns for n in field_counts),
        )
        expected.append(
            (file.file_id, file.dataset, *stats, ",".join(file.missing), file.usable)
        )
    return expected


def csv_header_cleanup(data_dir):
    expected = []
    for file in plain.files(data_dir):
        named_columns = [name for name in file.header if "Unnamed" not in name]
        sanitized = {
            name: "_".join(re.split(r"\W+", name)).lower().strip("_")
            for name in named_columns
        }
        for column_no, name in enumerate(file.header, start=1):
            outcome = ("dropped", None, None)
            if name in sanitized:
                has_collision = list(sanitized.values()).count(sanitized[name]) > 1
                problem = (
                    "empty"
                    if not sanitized[name]
                    else "collision" if has_collision else None
                )
                outcome = (
                    "metric" if name[:3] in ("d1_", "h1_") else "base",
                    sanitized[name],
                    problem,
                )
            expected.append((file.file_id, column_no, name, *outcome))
    return expected


def csv_typed_read(data_dir):
    expected = []
    for file in plain.files(data_dir, "retail"):
        for record_no, row in file.good().items():
            row |= {name: plain.whole(row[name]) for name in ("Quantity", "CustomerID")}
            row["UnitPrice"] = row["UnitPrice"] and float(row["UnitPrice"])
            values = [row[name] for name in plain.REQUIRED_COLUMNS["retail"]]
            expected.append((len(expected) + 1, file.file_id, record_no, *values))
    return expected


def csv_schema_drift(data_dir):
    expected, latest_by_dataset = [], {}
    for file in filter(lambda file: file.header, plain.files(data_dir)):
        previous, latest_by_dataset[file.dataset] = (
            latest_by_dataset.get(file.dataset),
            file,
        )
        if previous and previous.header != file.header:
            old, new = previous.header, file.header
            changes = sorted(set(new) - set(old)), sorted(set(old) - set(new))
            is_reordered = [n for n in new if n in old] != [n for n in old if n in new]
            expected.append(
                (file.file_id, file.dataset, previous.file_id, *changes, is_reordered)
            )
    return expected


def source_row_order(data_dir):
    positions = [
        (file.file_id, record_no)
        for file in plain.files(data_dir)
        for record_no in file.records
    ]
    return [
        (source_no, *position) for source_no, position in enumerate(positions, start=1)
    ]


def titles_csv_to_sql(data_dir):
    records = plain.good_records(data_dir, "titles")
    shows = []
    for row in records:
        filled = {
            name: row[name] or "N/A" for name in ("date_added", "rating", "duration")
        }
        row |= filled | {"release_year": plain.whole(row["release_year"]) or 0}
        show_columns = "show_id type title date_added release_year rating duration description".split()
        shows.append([row[name] for name in show_columns])
    tables = {"shows": _deduplicate_by_key(shows)}
    list_columns = dict(
        actors="cast", directors="director", countries="country", genres="listed_in"
    )
    for name, column in list_columns.items():
        links = {
            (row["show_id"], item)
            for row in records
            for item in plain.items(row[column])
        }
        tables[name] = list(enumerate(sorted({item for _, item in links}), start=1))
        id_by_item = {item: item_id for item_id, item in tables[name]}
        tables[f"shows_{name}"] = [
            (show_id, id_by_item[item]) for show_id, item in links
        ]
    return _format_statements(tables)


def retail_csv_to_sql(data_dir):
    def parse_date_and_time(text):
        formats = {
            r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
        }
        try:
            [matched_format] = [
                fmt
                for pattern, fmt in formats.items()
                if re.fullmatch(pattern, text or "")
            ]
            return tuple(str(datetime.strptime(text, matched_format)).split())
        except ValueError:
            return None, None

    customers = []
    products = []
    invoices = []
    lines = defaultdict(set)
    for row in plain.good_records(data_dir, "retail"):
        customers.append(
            (plain.whole(row["CustomerID"]) or 0, row["Country"] or "Unknown")
        )
        products.append((row["StockCode"], row["Description"] or "N/A"))
        invoices.append(
            (
                row["InvoiceNo"],
                customers[-1][0],
                *parse_date_and_time(row["InvoiceDate"]),
            )
        )
        measures = plain.whole(row["Quantity"]), row["UnitPrice"] and Decimal(
            row["UnitPrice"]
        )
        line = (*measures, customers[-1], products[-1], invoices[-1])
        lines[row["InvoiceNo"], row["StockCode"]].add(line)

    details = []
    for key in filter(all, lines):
        prices = [price for _, price, *_ in lines[key] if price is not None]
        mean_price = sum(prices) / len(prices) if prices else None
        rounded_price = (
            None
            if mean_price is None
            else mean_price.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        )
        details.append(
            (*key, sum(quantity or 0 for quantity, *_ in lines[key]), rounded_price)
        )
    entities = {"Customers": customers, "Products": products, "Invoices": invoices}
    tables = {name: _deduplicate_by_key(rows) for name, rows in entities.items()}
    return _format_statements(tables | {"Order_Details": details})


def expected_run_all_datasets(data_dir):
    expected = []
    key_columns = {
        "titles": "show_id",
        "retail": "InvoiceNo",
        "clinical": "encounter_id",
    }
    for order, (dataset, key) in enumerate(key_columns.items(), start=1):
        files, valid_records = plain.files(data_dir, dataset), plain.good_records(
            data_dir, dataset
        )
        num_unusable = sum(not f.usable for f in files)
        num_invalid = sum(len(f.bad()) for f in files)
        distinct_keys = {
            row[key] or ("0" if dataset == "clinical" else None)
            for row in valid_records
        }
        expected.append(
            (
                dataset,
                order,
                len(files),
                num_unusable,
                len(valid_records),
                num_invalid,
                len(distinct_keys),
            )
        )
    return expected


def expected_show_components(data_dir):
    edges = []
    for row in plain.table(data_dir, "title_rows"):
        if row["show_id"] is not None:
            actors = set(plain.items(row["cast_list"])) - {"", "N/A"}
            show = ("show", row["show_id"])
            edges += [(show, show), *((show, ("actor", actor)) for actor in actors)]
    expected = []
    for component in set(
        map(frozenset, plain.find_connected_components(edges).values())
    ):
        shows = [name for node_type, name in component if node_type == "show"]
        expected += [
            (show, min(shows), len(shows), len(component) - len(shows))
            for show in shows
        ]
    return expected


def expected_catalog_spelling_variants(data_dir):
    rows = plain.table(data_dir, "title_rows")
    expected = []
    for list_spec in model.LISTS:
        counts = Counter(
            item for row in rows for item in plain.items(row[list_spec.column])
        )
        groups = defaultdict(list)
        for item in sorted(counts):
            groups[plain.folded(item)].append(item)
        for variants in filter(lambda group: len(group) > 1, groups.values()):
            canonical = max(variants, key=counts.get)
            expected += [
                (list_spec.catalog, v, counts[v], len(variants), canonical)
                for v in variants
            ]
    return expected


def expected_stream_csv_ingest(data_dir):
    first_id_by_content, rows = {}, []
    for file in plain.files(data_dir):
        first_id = first_id_by_content.setdefault(
            (file.dataset, file.content), file.file_id
        )
        if not file.usable:
            outcome = ("unusable", None, 0, 0)
        elif first_id < file.file_id:
            outcome = ("resent", first_id, 0, 0)
        else:
            outcome = ("loaded", None, len(file.good()), len(file.bad()))
        rows.append((file.file_id, file.dataset, *outcome))
    return rows


def _format_statements(tables):
    def to_sql_literal(value):
        if isinstance(value, str):
            return "'" + "''".join(value.split("'")) + "'"
        return "NULL" if value is None else f"{value}"

    template = "INSERT INTO {} VALUES ({}) ON CONFLICT DO NOTHING;"
    return [
        (name, template.format(name, ", ".join(map(to_sql_literal, row))))
        for name, rows in tables.items()
        for row in rows
    ]


def _deduplicate_by_key(rows):
    return {row[0]: row for row in reversed(rows)}.values()

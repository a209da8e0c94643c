"""Small test corpora. All texts, hosts and labels are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import assert_same_rows

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}

# Column names that the operators use internally, plus one that looks like a nested field path.
CONFLICTING_COLUMNS = "row key count words lines block node document hash rank draw learn score a.b".split()

_COMMON_WORDS = (
    "the the the of of and and to a in is that it for was on with as".split()
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, length=80):
    """Generate sentences that mix random pseudo-words with common stop words."""
    rng = random.Random(seed)

    def generate_word():
        rare_word = "".join(
            rng.choices(["th", "er", "on", "an", "re", "ing", "st", "ly", "ou"], k=3)
        )
        return rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else rare_word

    return " ".join(generate_word() + "." * (index % 9 == 8) for index in range(length))


def replace_random_words(text, num_edits, seed):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def tokenize_lowercase(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_edge_case_documents():
    """Return (doc_id, text) rows covering nulls, empty and very long texts, ties and duplicates."""
    long_text = "\n".join(generate_text(seed, 100) for seed in range(1000, 1300))
    return [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (2, generate_text(1).upper()),
        (None, generate_text(1)),
        (None, generate_text(3)),
        (None, None),
        (3, None),
        (4, ""),
        (4, ""),
        (5, " \t\r\n\x0b\x0c"),
        (6, "Alone"),
        (7, "alone\n"),
        (8, "ÉCOLE école\xa0x \x1c y\x85 <|endoftext|> 😀 日本語 #*$%&|<> \x00"),
        (9, "a a a a b a a a\n\nshared LINE of text\r\n\na a a a b a a a"),
        (10, f"  Shared line of TEXT\n{generate_text(4)}\nÉcole normale"),
        (11, f"{replace_random_words(generate_text(4), 1, 0)}\nécole normale\nshort"),
        (-12, "12345 67890\nshort"),
        (2**40, long_text),
    ]


def create_dataframe(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame through Arrow so that no Python workers are needed."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    return spark.createDataFrame(table, schema).coalesce(3)


def write_tables(data_dir, **tables):
    """Write every table as Parquet with `CONFLICTING_COLUMNS` added, and return the directory."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def assert_matches_sql(result, data_dir, sql):
    """Assert that `result` matches the DuckDB output of `sql` on the columns the query returns."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert_same_rows(result.select(*expected.columns), expected.fetchall())

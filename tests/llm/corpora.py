"""Small test corpora and helpers for reading and querying them. All texts are synthetic."""

import random
import zlib
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewlens.plain_sql import plain_sql
from tests.sample_data import create_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}
# Added to every table to catch collisions with the operators' internal column names.
COLLIDING_COLUMN_NAMES = (
    "doc",
    "row",
    "node",
    "label",
    "count",
    "score",
    "kept",
    "start",
    "ids",
    "digest",
    "origin",
    "text_key",
    "stratum",
    "good",
    "n_words",
    "class_id",
    "is_first",
    "host",
    "rule",
    "template",
    "seed",
    "word",
    "held_out",
    "n_chars",
    "_salt",
    "odd.name",
)
SYLLABLES = {
    "en": ("th", "ing", "er", "ou", "wh", "ed", "ly", "sh", "ea", "nd"),
    "de": ("sch", "ung", "ei", "ü", "keit", "ver", "tz", "ä", "pf", "ß"),
    "ru": ("ст", "но", "ве", "ль", "щи", "ка", "ры", "до", "жу", "ем"),
}
EDGE_CASE_TEXTS = (
    "It's 3.14!  Two  spaces,\ttabs\r\n\n\nand lines.  <|endoftext|> x<|startoftext|>y \n",
    " \t\n ",
    "NBSP\u00a0 wide\u3000 next\u0085 line\u2028 e\u0301 \u0301 İΣΑΣ \x00\x1c \x0b\x0c end",
    "中文没有空格。😀😀 ١٢٣ a,b;c:d?e!f...g",
    "12 34 !!",
)


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(word + rng.choice(separators) for word in tokens).strip()


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at `positions` with placeholder words."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}q{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_dataframe(
        spark, "doc_id long, text string", enumerate(texts)
    ).repartition(partitions)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and huge texts, and duplicate IDs and rows."""
    item = prose(900, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        prose(1, 60_000),
        "z" * 5_000,
        "again and again " * 40,
    ]
    texts += [
        f"{prose(2)} {item}",
        "same line\nsame line\n \n \nsame line \n" + prose(3),
    ]
    texts += [prose(seed) for seed in range(10, 20)]
    article = f"<nav><a href=/>Home</a></nav><article><p>{prose(4)}</p></article>"
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "HTTP://WWW.Example.NET/en/A?x#y",
        "x://org#/fr/",
    ]
    urls += ["a://net?/", "a://Énet/", "a://b://c/", "a://example.com/de/\n"]
    urls += ["a://long" + "/s" * 9_000]
    return {
        "documents": [
            *((doc_id, text, "en") for doc_id, text in enumerate(texts)),
            *[(50, prose(5, lang="de"), "de")] * 3,
            (50, prose(6), None),
            (None, prose(7), "en"),
            (None, None, None),
            (-(2**63), prose(8), "en"),
        ],
        "pages": [
            *((page_id, url, article) for page_id, url in enumerate(urls)),
            *[(20, "https://a.org/fr/1", None), (None, "https://net/", "")] * 2,
            (21, "https://b.org/", "<div>" * 5_000 + prose(9, 60_000)),
        ],
        "labels": [
            (50, 1),
            (50, 0),
            (None, 1),
            (3, None),
            (4, 7),
            (999, 0),
            (5, 1),
            (5, 1),
        ],
        "benchmark": [
            (1, item),
            (1, item),
            (None, prose(901, 20)),
            (2, None),
            (3, ""),
            (4, "ing"),
        ],
    }


def write_corpus(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write two Parquet files per table and return the directory. Omitted tables are left empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, schema)
        for column in COLLIDING_COLUMN_NAMES:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for index, part in enumerate(
            [table[: len(table) // 3], table[len(table) // 3 :]]
        ):
            pq.write_table(part, data_dir / f"{name}.parquet" / f"{index}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def run_corpus_sql(data_dir: str, query_name: str) -> list[tuple]:
    """Run a plain SQL query and return its rows. DuckDB lacks CRC-32, so a macro provides it."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            columns = ", ".join(StructType.fromDDL(SCHEMAS[table]).names)
            conn.execute(f"CREATE VIEW {table} AS SELECT {columns} FROM '{files}'")
        ids = sorted(
            {
                str(doc_id)
                for (doc_id,) in read_stored_rows(data_dir, "documents", "doc_id")
            }
        )
        conn.execute("CREATE TABLE checksums (input VARCHAR, crc BIGINT)")
        checksums = [zlib.crc32(doc_id.encode()) for doc_id in ids]
        conn.execute(
            "INSERT INTO checksums SELECT unnest(?), unnest(?)", [ids, checksums]
        )
        conn.execute(
            "CREATE MACRO crc32(x) AS (SELECT crc FROM checksums WHERE input = x)"
        )
        return conn.execute(plain_sql(query_name)).fetchall()

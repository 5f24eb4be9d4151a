"""Small test corpora. All texts, addresses and numbers are synthetic, and any corruption is intentional."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = Sequence[tuple[int | None, str | None]]

SYLLABLES = ["ba", "ko", "mi", "te", "ru", "so", "la", "né", "fü", "di", "po", "ga"]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "id_key row_hash row count words spans n_tokens shares stratum digest hits revealing score a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "two   words",
    "ÀÉÎ İstanbul ΟΔΟΣ Straße e\u0301 \u0301x \u212a",
    "no\u00a0break \u00a0 wide\u3000 \u2028 x\u0085 y \x1c z  \n\n  end  ",
    "\ufeff😀 日本語。\n次の行 \x00nul\x00 it's we'll 'd",
    "a  <|endoftext|> b<|startoftext|>  <|endoftext|",
    "same line\n\n \nsame line\r\nsame line\n \n# * $ % & | < >",
    "ha " * 400,
    "x" * 3000,
]


def generate_text(rng: Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    ).strip()


def mutate_text(rng: Random, text: str, n_edits: int) -> str:
    """Apply up to `n_edits` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str]) -> Rows:
    """Assign ids from 100 to the texts and edge cases, then repeat the first texts with null, duplicate and extreme ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], 100))
    (first_id, first), (_, second), (_, third) = rows[:3]
    null_id_rows = [(None, first), (None, third), (None, None)]
    return [
        *rows,
        rows[0],
        (first_id, second),
        *null_id_rows,
        (0, third),
        (-(2**63), second),
    ]


def table(rows: Rows, **columns: Sequence) -> pa.Table:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    base_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [None if index % 5 == 0 else "en" for index in range(len(rows))],
            pa.string(),
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return pa.table(
        base_columns
        | dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["mine"] * len(rows), pa.string())
        )
        | columns
    )


def make_corpus_df(spark: SparkSession, rows: Rows, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(table(rows, **columns)).repartition(3)


def write_corpus(
    data_dir: Path, rows: Rows, benchmark: Rows = (), labels: Sequence[tuple] = ()
) -> str:
    documents_dir = data_dir / "documents.parquet"
    documents_dir.mkdir(parents=True)
    for part in range(3):
        pq.write_table(table(rows[part::3]), documents_dir / f"{part}.parquet")
    pq.write_table(
        table(benchmark).rename_columns({"doc_id": "item_id"}),
        data_dir / "benchmark.parquet",
    )
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    records = [dict(zip(schema.names, row)) for row in labels]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / "labels.parquet")
    return str(data_dir)


def read_rows(data_dir: Path | str, table_name: str = "documents") -> Rows:
    ids, texts = pq.read_table(f"{data_dir}/{table_name}.parquet").columns[:2]
    return list(zip(ids.to_pylist(), texts.to_pylist()))

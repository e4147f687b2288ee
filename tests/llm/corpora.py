"""Small test corpora. All words, insults and labels are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rolesift.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
INSULTS = ["zorkwit", "blargface", "snivelgrub", "muckspout"]
SYLLABLES = {
    "north": "ka ri to mu se na vo li pe du".split(),
    "south": "esh orn ull ang ibb oft yrr emp usk ald".split(),
    "east": "да ни ко ру ме ло вы шу же ти".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "score rank key row digest root leaf budget tokens size count list shard group_size bitmap_word a.b".split()


def prose(dice: random.Random, words: int, language: str = "north") -> str:
    """Generate random sentences in a synthetic language."""

    def generate_word() -> str:
        return "".join(
            dice.choices(SYLLABLES[language], k=dice.choice([1, 2, 2, 3, 4]))
        )

    return " ".join(
        generate_word() + ("." if dice.random() < 0.1 else "") for _ in range(words)
    ).capitalize()


def insulting(dice: random.Random, words: int) -> str:
    tokens = prose(dice, words).split()
    for insult in dice.choices(INSULTS, k=3):
        tokens.insert(dice.randrange(len(tokens) + 1), insult)
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def read_parquet_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows as Parquet tables and return the folder path. Omitted tables are written empty."""
    long_type, string_type = pa.int64(), pa.string()
    schemas = {
        "documents": {
            "doc_id": long_type,
            "text": string_type,
            "lang": string_type,
            "source": string_type,
            "n_chars": long_type,
        },
        "labels": {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        "pages": {"page_id": long_type, "url": string_type, "html": string_type},
        "embeddings": {"vec_id": long_type, "embedding": pa.list_(pa.float32())},
    }
    for name, columns in schemas.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)

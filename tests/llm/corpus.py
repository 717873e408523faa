"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
PAGES_SCHEMA = "page_id long, url string, html string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\nthree",
    "nul\x00 bytes\x00\x00 and\x1f separators\xa0that are\x85not ASCII",
    "École ÉCOLE e\u0301cole \u0301 漢字 🙂 İı ΣΑΣ",
    "it's ~ a~b <|endoftext|> <|ENDOFTEXT|> 12,345.6",
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "a b block copies count ids kept key length model n node offset row score shard size target weight".split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "vor", "zen"]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions in operators."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.repartition(3).withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in arrow_schema.names
        }
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase(text))


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(n_words)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}

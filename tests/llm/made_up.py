"""Test text data. All of it is synthetic, including anything that looks corrupt or secret."""

import random
import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.made_up import write_rows
from tracecost.sources.frames import create_broadcastable_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "north": "th er on an re he in ed nd ha".split(),
    "south": "ción ue as ra do ñe ll ez qui bo".split(),
    "east": "жи ро ва ни ко ст ль да мы ут".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "42 !? 7",
    "It's we'll I'M  'quoted'\n\n\n  x \n",
    "nul\x00byte \x1c\x1f \x85 next line wide　space",
    "ÀÉ İstanbul ẞ ǅ ſ K 語語 👩‍👩‍👧 é",
    "<|endoftext|> <s> </s> <unk> ▁ ▁a a▁ b",
    "a" * 5_001,
    "the the " * 400,
    "same line\nsame line\n\n \nsame line\r\nother\nsame line",
]


def generate_text(seed, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark, texts, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    rows = ({"doc_id": n, "text": text} for n, text in enumerate(texts))
    return create_broadcastable_df(spark, rows, "doc_id long, text string").coalesce(
        partitions
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns ordered by ``doc_id``: values for one column, tuples for several."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def write_corpus(folder: Path, documents=(), pages=(), labels=(), benchmark=()) -> str:
    """Write the given rows as Parquet tables in ``folder`` and return its path."""
    for name, rows, schema_ddl in (
        (
            "documents",
            documents,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        ("pages", pages, "page_id long, url string, html string"),
        ("labels", labels, "doc_id long, quality int"),
        ("benchmark", benchmark, "item_id long, text string"),
    ):
        write_rows(folder / f"{name}.parquet", rows, StructType.fromDDL(schema_ddl))
    return str(folder)

"""Documents made up for the tests, and plain versions of rules that several operators share."""

from __future__ import annotations

import hashlib

PASSAGE = " ".join(f"w{i}" for i in range(40))
TEXTS = [
    None, "", "   \n\t", "one", "one two", "The cat sat on the mat and looked at the dog", PASSAGE, PASSAGE,
    f"before {PASSAGE} after", " ".join(f"w{i}" for i in range(5, 17)), "und " * 60, "x" * 5000,
    " ".join(f"v{i % 700}" for i in range(6000)), "ÉTÉ à la plage 😀 １２", PASSAGE.upper(), "  two\x0b lines \r\n\n",
]
SCHEMA = "doc_id long, text string, lang string, source string, spans double, n string, row int"


def documents(spark, texts=TEXTS):
    """A documents table with one repeated row, a row without id, and columns named as operators name their own."""
    rows = [(i, text, ["en", "fr", None][i % 3], "s", 0.5, "n", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, texts[-1], None, None, None, None, None)], SCHEMA)


def folder_of(path, **tables) -> str:
    """A new folder with each of the tables as a Parquet table."""
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

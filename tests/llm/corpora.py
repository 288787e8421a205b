"""Small test corpora. All texts, names, addresses and keys in them are synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from frostline.sources.reports import create_local_dataframe
from tests.helpers import write_rows

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score size rank key row kept shard fingerprint cluster pool identity copy Verdict measures "
    "_identity _copy _verdict _measures _key _salt"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo é ün the an of 東 Zu".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generates random words with occasional punctuation and line breaks."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(num_words)
    ).strip()


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Returns (ID, text) pairs with nulls, blanks, a very long text, and duplicate rows and IDs."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c"),
        (1003, "one"),
        (1004, "no break in here, \x00 nor \x1f 😀"),
        (1005, random_text(1005, 30_000)),
        (1006, random_text(1006, 40)),
        (1006, random_text(1006, 40)),
        (1006, random_text(1007, 40)),
        (None, random_text(1008, 40)),
        (None, random_text(1006, 40)),
        (-5, "a " * 300),
    ]


def make_document_rows(
    texts: Sequence[tuple], sources: Sequence = ("b", "a", None, "C")
) -> list[tuple]:
    """Builds full document rows from (ID, text) pairs, deriving the source from the ID."""
    return [
        (
            doc_id,
            text,
            None,
            sources[(doc_id or 0) % len(sources)],
            len(text) if text else None,
        )
        for doc_id, text in texts
    ]


def documents(
    spark: SparkSession, texts: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Builds a documents DataFrame with extra columns to test for column name collisions."""
    schema = DOCUMENT_SCHEMA + "".join(
        f", {name} STRING" for name in CONFLICTING_COLUMNS
    )
    rows = [(*row, *CONFLICTING_COLUMNS) for row in make_document_rows(texts)]
    return create_local_dataframe(spark, schema, rows).repartition(partitions)


def write_corpus(
    data_dir: Path, texts: Sequence[tuple], labels: Sequence[tuple] = ()
) -> str:
    """Writes the ``documents`` and ``labels`` tables to ``data_dir``, and returns its path."""
    write_rows(
        data_dir / "documents.parquet", DOCUMENT_SCHEMA, make_document_rows(texts)
    )
    write_rows(data_dir / "labels.parquet", LABEL_SCHEMA, labels)
    return str(data_dir)

"""Synthetic text for the corpus tests. All words, insults, addresses and corrupt bytes in these tests are invented."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallystar.operators.frames import create_local_df

# Names that collide with the operators' intermediate or output columns, and names that need escaping.
CLASHING_NAMES = (
    *(
        "row",
        "rank",
        "version",
        "cuts",
        "_cuts",
        "_fields",
        "_salt",
        "_judged",
        "target",
        "values",
        "span",
        "copy",
    ),
    *(
        "moment",
        "entry",
        "digest",
        "size",
        "group",
        "score",
        "kept",
        "text_hash",
        "ids",
        "a.b",
        "c`d",
    ),
)


def vocabulary(
    letters: str = "abdeiklmnorstu", size: int = 3000, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size)]


WORDS = vocabulary()


def prose(
    seed, num_sentences: int = 8, words: list[str] = WORDS, length: int = 10
) -> str:
    """Generate sentences of ``length`` words each, sampling earlier vocabulary words more often."""
    rng = random.Random(seed)
    tokens = [
        words[int(len(words) ** rng.random()) - 1]
        for _ in range(num_sentences * length)
    ]
    return " ".join(
        " ".join(tokens[i : i + length]).capitalize() + "."
        for i in range(0, len(tokens), length)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a corpus DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_df(spark, rows, "doc_id long, text string")


def labels(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, label int")


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return null, empty, blank, non-ASCII and very long texts, duplicate rows, one id with two texts, and null ids."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "x",
        "¿Qué? Ñandú — «ça» İ ß 🙂\x00",
        "你好。世界！",
        "y" * 100_000,
    ]
    rows = list(enumerate([*texts, prose("long", 7000)], first_id))
    duplicate_row = (first_id + 20, prose("twice"))
    shared_id = first_id + 21
    rows += [
        duplicate_row,
        duplicate_row,
        (shared_id, prose("one")),
        (shared_id, prose("two")),
    ]
    return [*rows, (None, prose("no id")), (None, None)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = [lit(name).alias(name) for name in CLASHING_NAMES]
    return df.select(
        "*", *extra_cols, create_map(lit("key"), lit(1)).alias("unhashable")
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)

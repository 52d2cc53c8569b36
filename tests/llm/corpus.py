"""A small corpus full of odd rows. All of its text is made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, included to catch name collisions.
CLASHING_COLUMNS = "doc variant row ranges count start n_words kept score block tokens length hits".split()

_SYLLABLES = "an er in on the re st ou ti é ü ña 東 Ka Lo".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ".\n"]) for _ in range(n_words)
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for n in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{n}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "Two\twords",
        "Éa b c",
        "éa b c",
        "no break \x00 nul \x1c 😀 <|endoftext|> J̌ İ ΑΣ. it's",
        "x" * 5000,
        "a " * 400,
        "ab cd ef " * 30,
        base,
        base,
        base.replace(" ", "\t "),
        base.upper(),
        *(apply_random_edits(base, seed, 1 + seed % 6) for seed in range(12)),
        *(
            f"{generate_text(seed, 40)} {passage} {generate_text(seed + 50, 10)}"
            for seed in range(10, 14)
        ),
        f"{passage}\n{generate_text(20, 5)}\n{passage}",
        " ".join(split_words(passage)[:35]),
        " ".join(split_words(passage)[10:44]),
        " ".join(split_words(passage)[20:] + split_words(base)[:50]),
        long_text,
        f"{generate_text(4, 7)} {long_text[20_000:110_000]}",
        "same line\n" * 3 + "\n \n" + generate_text(5, 80) + "\nsame line\r",
        " | ".join(split_words(generate_text(6, 70))),
        *(generate_text(seed, 45 + 3 * seed) for seed in range(30, 50)),
    ]
    ids = random.Random(0).sample(range(-20, 500), len(texts))
    duplicate_row = (600, generate_text(7, 90))
    null_id_rows = [
        (None, generate_text(8, 70)),
        (None, apply_random_edits(base, 99, 1)),
        (None, None),
    ]
    return [
        *zip(ids, texts, strict=True),
        duplicate_row,
        duplicate_row,
        (600, generate_text(9, 55)),
        *null_id_rows,
    ]


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame from ``rows``, with ``CLASHING_COLUMNS`` added."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))

"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiou"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "a",
    "  two  spaces   and a tail  ",
    "it's we'll THEY'RE 'd ''s 12,345.60 x2y",
    "line\nbreak \n\n indented\r\n\ttab \r",
    "no    break   em　 wide\u0085 next  \x1c\x1f sep",
    "mark ▁ ▁▁a ▁ b",
    "Ünïcödé é ﬁ İ ß 日本語の 文章 русский 🙂👩‍👩‍👧 \U0010ffff",
    "<|endoftext|> a <|endoftext|><|endoftext|>b <s> </s> <unk> <|startoftext|>",
    "nul\x00 \x00byte ﻿�",
    "a" * 30_001,
    " " * 1000 + "x",
    "so many words " * 60_000,
]


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words, with each short word far more frequent than each long one."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3))))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA, num_partitions)


def table(spark, rows, schema, num_partitions=3):
    return spark.createDataFrame(rows, schema).coalesce(num_partitions)


def with_conflicting_columns(df, *column_names):
    """Add string columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("mine") for name in column_names})

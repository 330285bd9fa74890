"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.llm.tables import SCHEMAS
from tests.support import make_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "ve", "ö", "ñe", "dor", "bi", "us"]
# Column names that the operators use internally.
CLASHING_NAMES = """row key group pool block part place count digest words lines kept score host path good fit payload
    identity original fingerprint component_id n_words n_tokens origin label draw turns weight _salt""".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random text with 12 words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + (" " if i % 12 else "\n") for i, word in enumerate(words, start=1)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÄÖ\u00a0no\u2003break\x1cnor\x85here \x00 😀 中文 İ",
    "a a a a a a a a a a a a",
    "  padded\r\nlines\n\nlines\n \nlines\r\n padded  ",
    "x" * 5000 + " " + "x" * 4999 + "y",
    "#*$%&|<> <|endoftext|>  <|endoftext|>\n<|endoftext|> it's",
    generate_prose(999, 30_000),
]


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build documents covering the edge-case texts, nulls in each column, a duplicate row and an ID with two texts."""
    rows = [make_document(9000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        make_document(9100, generate_prose(9100, 60), None, None),
        make_document(None, generate_prose(9101, 60)),
    ]
    rows += [make_document(9102, generate_prose(9102, 60))] * 2
    return [
        *rows,
        make_document(-5, generate_prose(9103, 60)),
        make_document(-5, generate_prose(9104, 60)),
    ]


def corpus_table(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus DataFrame coalesced to two partitions, with extra columns to expose name collisions."""
    df = make_df(spark, rows, SCHEMAS[table]).coalesce(2)
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})

"""Small synthetic corpora for the tests."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces\tand a tab \r\n",
    "\x00\x01 control",
    "ÄÖÜ ß İstanbul ΟΔΟΣ J\u030c e\u0301 \u00a0\u2003",
    "汉字と絵文字 🙂🙃 \U0010ffff \ufffd",
    "\u2581marked\u2581\u2581 <s> </s> <unk> <0x41>",
    "it's <|endoftext|> <|EndOfText|> 3.14, don't... A,b.C 'S x.'s",
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row hash block bitmap split claim key kept keep_id score predicted ids decoded start length "
    "spans node value part line place rank piece offset label count size shard anchor a.b"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of two to four syllables."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioué"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words."""
    return " ".join(words(rng, num_words))


def generate_toxic_text(rng: random.Random, num_words: int) -> str:
    """Generate random text containing three variants of a made-up toxic word."""
    all_words = words(rng, num_words) + [f"zargup{suffix}" for suffix in words(rng, 3)]
    return " ".join(rng.sample(all_words, len(all_words)))


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

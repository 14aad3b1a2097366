"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two WORDS",
    "Élan ÉLAN naïve İstanbul 東京 😀\u00a0joined\u2003too\x1cand\x00more",
    "it's  we'll\n\n  don't <|endoftext|> 12345 #tag <b>&|</b>\r\n",
    "same line\nsame line\n\n\nsame line \nsame line",
]
_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pé", "zu", "an", "or"]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random synthetic words in which repeated phrases are rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "site"
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(
        spark,
        [(i, text, "xx", source, len(text or "")) for i, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_TO_LOWER))


def sort_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)

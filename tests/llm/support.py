"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ta ma na ri ko su mi to ya".split(),
    "bb": "sch ung ber ein lich keit ver zu ö pf".split(),
    "cc": "eau oi que é ment aux ier elle on ç".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row lines dropped digest node root score size terms copies epoch tree host paths".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of random words with one to four syllables each."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Tokenize text into words the same way the operators do."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a two-partition DataFrame from texts (given sequential IDs) or tuples of leading column values."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal columns, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})

"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "tu", "ro", "mi", "na", "su"],
    "sch": ["sch", "ung", "ei", "ßt", "ö", "na", "pf"],
    "ви": ["ви", "ра", "то", "ж", "ло", "на"],
}

# Column names that the operators use internally, plus names that need quoting.
CLASHING_COLUMN_NAMES = """id row key size digest content possible epoch rank host wrapper language count value part first
kind start end pivots shard block offset sequence_id _word _copy _serial a.b""".split()


def random_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(rows: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and, optionally, source and language."""
    padded = ((*row, *("web", None)[len(row) - 2 :]) for row in rows)
    return make_df(
        DOCUMENTS_SCHEMA,
        [(i, text, lang, source, len(text or "")) for i, text, source, lang in padded],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CLASHING_COLUMN_NAMES`, using the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMN_NAMES))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple[int | None, int]]:
    """Compare all pairs and return each row's connected component (its minimum non-null ID) and degree."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                for row in (merged := components[left] | components[right]):
                    components[row] = merged
    return [
        (min({ids[row] for row in members} - {None}, default=None), n)
        for members, n in zip(components, degrees)
    ]

"""Synthetic data for the corpus tests: random prose, low-quality text and edge cases."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from outcomelens.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit sich für".split(),
}
_RARE_WORDS = [
    "".join(syllables)
    for syllables in product("ba ke lo mi nu ra se tö vi wa".split(), repeat=4)
]


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        rng.choice(COMMON_WORDS[lang] if rng.random() < 0.35 else _RARE_WORDS)
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace up to ``num_replacements`` randomly chosen words with random rare words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), min(num_replacements, len(words))):
        words[index] = rng.choice(_RARE_WORDS)
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text: all caps, symbol noise, a keyword list or one repeated word."""
    words = generate_text(seed, 200).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " | ".join(word for word in words if len(word) > 6),
        " ".join([max(words, key=len)] * (40 + seed % 50)),
    ][seed % 4]


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 2
) -> DataFrame:
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(
        num_partitions
    )


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "ÉA\N{NO-BREAK SPACE}b 🚀\0c",
    "w" * 70_000,
    LONG_TEXT,
]

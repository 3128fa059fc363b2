"""Small test corpora. All text is synthetic, including the low-quality and duplicate documents."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from martloom.session import create_small_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed".split(),
    "fi": "ka lä mu ssa yö ki vuo ja".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "Ünï códe İ ΟΔΟΣ 漢字 🙂 é nul\x00byte \x1c ",
    "a" * 70_000,
    "#*$%&|<> same line\n#*$%&|<> same line\n \n \n",
]


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate seeded random text with 12 words per line and one to three syllables per word."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``num_edits`` words replaced by random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.getrandbits(32)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return create_small_dataframe(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_session_without_broadcast(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled, so joins are planned as they are for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session

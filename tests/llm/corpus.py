"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import functions as F

from courtcast.sources.tables import create_small_df

# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    fingerprint version word weight hash key table size label cell class_id shingles count score
    spans span value start end before after part tie cost participant messages license digest
    lane block slot rank draw row position ids terms weights shard toxic features _range _key
""".split()
PYTHON_OPERATORS = ("Python", "Pandas", "Arrow", "ExistingRDD")


def random_words(rng: random.Random, n: int) -> list[str]:
    """Generate ``n`` pseudowords of two to four syllables."""
    syllables = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def random_text(seed: int, n: int) -> str:
    return " ".join(random_words(random.Random(seed), n))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        [words[index]] = random_words(rng, 1)
    return " ".join(words)


def make_partitioned_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    df = create_small_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit("?") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def has_native_plan(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(operator in plan for operator in PYTHON_OPERATORS)

"""Helpers for generating synthetic test documents."""

import random

from tests.support import create_arrow_table

SYLLABLES = {
    "aa": "ka ki ku ta to mi na ra shi".split(),
    "bb": "sch berg ung heit ver öl zu ein".split(),
    "cc": "да ни ко ло ва ст ра".split(),
}


def generate_words(seed, count, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed, count, lang="aa"):
    return " ".join(generate_words(seed, count, lang))


def create_df(spark, rows, **columns):
    return spark.createDataFrame(
        create_arrow_table(columns or {"doc_id": "bigint", "text": "string"}, rows)
    )


def create_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return create_df(spark, list(enumerate(texts)))


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)

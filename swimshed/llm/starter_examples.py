"""Synthetic labelled examples for bootstrapping the PII and URL models before you have labels of your own."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from swimshed.llm.frames import literal_rows

# Template placeholders: # is a digit, ^ an uppercase letter, % a hexadecimal digit and ~ a word.
_PHONE_TEMPLATES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0## #### ####",
)
_NUMBER_TEMPLATES = (
    "########",
    "#########",
    "##########",
    "### ### ###",
    "####-####",
    "#############",
)
_CARD_TEMPLATES = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_DATE_TEMPLATES = ("19##-0#-1#", "1#/0#/19##", "2#.0#.19##")
_ACCOUNT_TEMPLATES = (
    "DE## #### #### #### #### ##",
    "GB##^^^^##############",
    "ES## #### #### #### #### ####",
)
_CODE_TEMPLATES = (
    "^^##^^######",
    "^^############",
    "3##.#.####.##",
    "1#:3#:2#",
    "%%:%%:%%:%%:%%:%%",
    "19##-20##",
    "+#.######",
)

# Each entry holds a PII kind (None for negative examples), its value templates and its context prefixes.
_SCENARIOS = (
    (
        "email",
        ("~ [at] ~ [dot] com", "~.~(at)~.org", "~ at ~ dot net"),
        ("", "email ", "write to ", "correo: "),
    ),
    (
        "ip",
        ("2001:db8::%%%%", "2001:db8:%%%:%%%%:%%:%%%%:%%%:%%%%", "fe80::%%%:%%%%"),
        ("", "client ", "IP: "),
    ),
    (
        "card",
        _CARD_TEMPLATES,
        ("card number ", "Visa ", "carte : ", "paid by card ", "tarjeta "),
    ),
    ("phone", _PHONE_TEMPLATES, ("", "", "call ", "Tel. ")),
    (
        "phone",
        _NUMBER_TEMPLATES[:5],
        ("phone: ", "call me on ", "Telefon ", "teléfono ", "mobile "),
    ),
    ("ssn", ("###-##-####",), ("", "SSN ")),
    ("ssn", ("#########", "### ## ####"), ("SSN: ", "social security number ")),
    ("iban", _ACCOUNT_TEMPLATES, ("", "IBAN ", "transfer to ", "Konto: ")),
    (
        "birth_date",
        _DATE_TEMPLATES,
        ("born on ", "date of birth: ", "DOB ", "geboren am ", "née le "),
    ),
    (None, _DATE_TEMPLATES, ("", "", "on ", "published ", "updated: ")),
    (None, _CARD_TEMPLATES, ("", "", "tracking code ", "serial ")),
    (None, _NUMBER_TEMPLATES, ("", "", "about ", "total ")),
    (
        None,
        (*_NUMBER_TEMPLATES, *_PHONE_TEMPLATES[1:3], "###-##-####"),
        ("order no. ", "invoice ", "ISBN ", "part ", "ticket "),
    ),
    (None, _CODE_TEMPLATES, ("", "", "version ", "ref ", "at ")),
    (
        None,
        ("~ at ~.com", "~ at www.~.org", "~ at ~.~"),
        ("", "now ", "see it ", "contact "),
    ),
)
_ENDINGS = (" ", " ", ". ", ", ", "\n", "! ")
_QUANTITIES = (" people ", " USD ", " bytes ", " views ")

# Site name keywords for blocked topics: gambling, drugs, adult, link spam, advertising, fraud and piracy.
_BLOCKED_TOPICS = (
    "casino poker bets betting slots jackpot roulette lotto win bonus",
    "pills viagra pharma meds steroids cheap discount",
    "adult porn xxx escort webcams hookup",
    "spam backlinks linkfarm autoblog spinner clickbait",
    "ads adserver tracker popunder banners clicks affiliate",
    "warez keygen torrent payday giveaway prize free",
)
_ALLOWED_WORDS = (
    "news wiki docs library science museum university recipes travel weather forum health garden music history "
    "council school journal sports books photos transit market energy family research manual archive reviews "
    "roads better winter freedom tracks skills farming cases education software open city daily art"
)


def generate_personal_data_examples(
    spark: SparkSession, count: int = 4000
) -> DataFrame:
    """Generate short texts, each containing one PII or non-PII value, with their ground-truth `spans`."""
    rng = random.Random(0)

    def generate_example() -> dict:
        kind, templates, prefixes = rng.choice(_SCENARIOS)
        before = _fill_template("~ ~ ", rng) + rng.choice(prefixes)
        value = _fill_template(rng.choice(templates), rng)
        after = rng.choice(
            _ENDINGS if kind else _ENDINGS + _QUANTITIES
        ) + _fill_template("~ ~", rng)
        span = {"kind": kind, "start": len(before), "end": len(before + value)}
        return {"text": before + value + after, "spans": [span] if kind else []}

    schema = "text: string, spans: array<struct<kind: string, start: int, `end`: int>>"
    return spark.range(1).select(
        literal_rows((generate_example() for _ in range(count)), schema)
    )


def generate_url_examples(spark: SparkSession, count: int = 1500) -> DataFrame:
    """Generate URLs under reserved domains with a `blocked` label. The two classes differ only in their keywords."""
    rng = random.Random(0)
    allowed_words = _ALLOWED_WORDS.split()

    def generate_example(blocked: bool) -> dict:
        words = (
            rng.choice(_BLOCKED_TOPICS).split()
            if blocked
            else [*rng.sample(allowed_words, 2), "~"]
        )
        keyword_slug = rng.choice(("-", "-", "")).join(
            rng.sample(words, rng.choice((1, 2, 2)))
        )
        site, page = rng.choice(
            (
                (keyword_slug, "####"),
                (keyword_slug, "####"),
                (f"{keyword_slug}-~", "~"),
                ("~", keyword_slug),
            )
        )
        host = f"{rng.choice(('', 'www.', 'm.', 'blog.'))}{site}.example.{rng.choice(('com', 'org', 'net'))}"
        path = f"{rng.choice(('', '/en', '/de', '/fr', '/es', '/~'))}/{page}{rng.choice(('', '/', '.html'))}"
        return {"url": _fill_template(f"https://{host}{path}", rng), "blocked": blocked}

    examples = (generate_example(i % 3 == 0) for i in range(count))
    return spark.range(1).select(
        literal_rows(examples, "url: string, blocked: boolean")
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(
            {"#": digits, "^": ascii_uppercase, "%": digits + "abcdef"}[match[0]]
        )

    return re.sub("[#^%~]", fill_placeholder, template)

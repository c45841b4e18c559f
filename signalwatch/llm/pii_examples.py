"""Synthetic training data for the PII detector, for use when no labelled data is available.

All values are generated from templates. PII values and hard negatives are embedded in the same
kind of random filler text, with and without a preceding context keyword.
"""

import random
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalwatch.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    PII_KINDS,
    Span,
    iban_remainder,
    luhn_remainder,
)

_EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Character set for each template placeholder; "~" expands to a random word.
_PLACEHOLDERS = {
    "#": string.digits,
    "^": "2345678",
    "*": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
    "&": string.ascii_uppercase + string.digits,
}

# Templates for PII that is recognisable without context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~.~@~.com",
        "~##@~.~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.de",
        "~.~ at ~ dot net",
        "~ @ ~.fr",
        "~{at}~{dot}org",
        "~%40~.com",
    ),
    "ip": (
        "1##.^#.#.1##",
        "^#.1##.^#[.]^#",
        "1##[.]#[.]^#[.]#",
        "2001:db8:****::***",
        "fe80::****:****",
        "2a0*:****:****:***:****:****:**:****",
    ),
    "card": (
        "4###############",
        "5^## #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "6011############",
        "2^##############",
        "5###############",
        "4### #### #### ####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "(^##) ###-####",
        "^##-###-####",
        "^##.###.####",
        "1-^##-###-####",
        "+4# ## #### ####",
        "+33 # ## ## ## ##",
        "+^##########",
        "0^ ## ## ## ##",
        "(0^#) #### ####",
    ),
    "ssn": ("^##-^#-^###",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 &&&& #### #### #### ##",
        "ES00 #### #### #### #### ####",
        "NL00&&&&##########",
    ),
    "secret": (
        "AKIA" + "&" * 15 + "#",
        "ghp_" + "?" * 35 + "#",
        "sk-" + "?" * 31 + "#",
    ),
}

# Templates that count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4###############", "^###############", "^### #### #### ####"),
    "phone": ("^#########", "^##-####", "0^# #######", "^## ### ###", "^## ### ####"),
    "ssn": ("^##^#^###", "^## ^# ^###"),
    "secret": (
        "*" * 31 + "#",
        "*" * 39 + "#",
        "*" * 63 + "#",
        "?" * 23 + "#",
        "?" * 42 + "#=",
    ),
}

# Hard negatives: templates that resemble PII but are not.
_NON_PII_TEMPLATES = (
    "20^#-0^-1#",
    "1#.0^.20^#",
    "20^#-0^-1# 1#:^#:0#",
    "19##-20##",
    "978-#-###-#####-#",
    "^.###.###",
    "^# ### ###",
    "^.#######",
    "^#.###### ^#.######",
    "1^########",
    "^###########",
    "#.#.####.###",
    "^###.#.##.#",
    "^# ## ### ## ####",
    "^### ^### ^###",
    "^## ^# # ^## ^# ^#",
    "(19##) ^##-^##",
    "^####-####",
    "~@#.#.#",
    "~ at ~.com",
    "~ at www.~.org",
    "~::~",
    "**:**:**:**:**:**",
    "********-****-4***-a***-************",
    "~/~/~_20##/~",
    "~-~-~-~-####",
    "# # # # # # # #",
    *(
        template
        for templates in _AMBIGUOUS_TEMPLATES.values()
        for template in templates
    ),
)
_KEYWORD_PREFIXES = (
    "{} ",
    "{}: ",
    "{} = ",
    '{} = "',
    "{} is ",
    "{} number ",
    "{} me on ",
    "my_{}=",
)
_SUFFIXES = (" ", " ", " ", ", ", ". ", "\n", '" ', "! ", "; ", " | ")


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and labelled PII ``spans``, deterministically for a given seed."""
    schema = to_arrow_schema(StructType.fromDDL(_EXAMPLE_SCHEMA))

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _generate_example(random.Random(f"{seed}/{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=schema
            )

    return spark.range(num_examples).mapInArrow(generate_batches, _EXAMPLE_SCHEMA)


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(3):
        text += "".join(f"{_random_word(rng)} " for _ in range(rng.randrange(8)))
        kind = rng.choice([*PII_KINDS, "phone", "card"]) if rng.random() < 0.5 else None
        has_keyword = rng.random() < 0.45
        if has_keyword:
            keyword = rng.choice(CONTEXT_KEYWORDS[kind] if kind else NON_PII_KEYWORDS)
            text += rng.choice(_KEYWORD_PREFIXES).format(keyword)
        value = _value(rng, kind, has_keyword)
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice(_SUFFIXES)
    return text, spans


def _value(rng: random.Random, kind: str | None, has_keyword: bool) -> str:
    templates = _UNAMBIGUOUS_TEMPLATES[kind] if kind else _NON_PII_TEMPLATES
    template = rng.choice(
        [*templates, *(_AMBIGUOUS_TEMPLATES.get(kind, ()) if has_keyword else ())]
    )
    value = "".join(
        _random_word(rng) if char == "~" else rng.choice(_PLACEHOLDERS.get(char, char))
        for char in template
    )
    if kind == "card" and not (has_keyword and rng.random() < 0.3):
        payload = value.replace(" ", "").replace("-", "")[:-1]
        return value[:-1] + str(-luhn_remainder(payload + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value.upper() if "*" in template and rng.random() < 0.2 else value


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

"""Synthetic labeled sentences for training the PII model until annotated documents exist. All values are random."""

import re
from collections.abc import Callable
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthline.llm.pii_candidates import (
    ACTION_WORDS,
    SALUTATION_WORDS,
    GIVEN_NAMES,
    MONTHS,
    PLACE_CUE_WORDS,
    STREET_TYPES,
    TITLES,
    passes_iban_check,
    passes_luhn,
)

# Possible substitutions for each placeholder in a format string.
PLACEHOLDER_VALUES = {
    "#": "0123456789",
    "%": "2345678",
    "~": "0123456789abcdef",
    "<word>": "amber birch cedar delta ember fjord grove heath juniper ash".split(),
    "<Word>": "Alder Brook Castle Dale Elm Fenwick Garland Holloway Ives Marsh".split(),
    "<Given>": sorted(GIVEN_NAMES),
    "<Rare>": (
        "Abara Brennic Castellanos Dovrin Eskelund Fenwick Halloway Ishikura Kowalczyk McArden Okonjo Varga"
    ).split(),
    "<Common>": (
        "Annual Board Central Customer Data Green Human Office Open Report Resources River Sales Support Team"
    ).split(),
    "<tld>": "com org net de fr".split(),
    "<month>": [*MONTHS.split("|"), "January", "March", "September"],
    "<street>": STREET_TYPES.split("|"),
}
NEUTRAL_PREFIXES = ["", "and then ", "it says ", "see ", "as before, ", "noted:\n"]
IMPERSONAL_PREFIXES = [
    "order ",
    "invoice no. ",
    "part number ",
    "serial: ",
    "your tracking code is ",
    "build ",
    "our ticket #",
]
IMPERSONAL_PREFIXES += [
    "the price was ",
    "a total of ",
    "item ",
    "batch no. ",
    "Reference: ",
    "the budget rose to ",
]
OPENINGS = [
    "",
    "Thanks for asking. ",
    "We met on Monday and ",
    "Hello,\n",
    "In our records, ",
]
ENDINGS = [
    "",
    ".",
    ", thanks.",
    " and nothing else",
    "\nSee you soon.",
    " (as of today)",
]

HOST_PREFIXES = ["from ", "ip ", "the host is ", "open from ", "Host: "]
UNIT_SUFFIXES = [" euros", " USD.", " units", " people", " bytes in all", " km"]
TITLE_PREFIXES = [f"{title}{dot} " for title in TITLES.split("|") for dot in ("", ".")]
SALUTATION_PREFIXES = [
    prefix
    for word in SALUTATION_WORDS.split("|")
    for prefix in (f"{word} ", f"{word.capitalize()}, ", f"{word}: ")
]
PLACE_PREFIXES = [f"{word} " for word in PLACE_CUE_WORDS.split("|")]
ACTION_SUFFIXES = [f" {word} that" for word in ACTION_WORDS.split("|")]
OBJECT_NAME_PREFIXES = [
    "the model name is ",
    "file name: ",
    "Product Name: ",
    "a project named ",
]
OBJECT_NAME_PREFIXES += ["Company name: ", "brand name "]

FULL_NAMES = [
    "<Given> <Rare>",
    "<Given> <Rare>",
    "<Given> <Word>",
    "<Given> <Rare>-<Rare>",
    "<Given> K. <Rare>",
]
RARE_NAMES = ["<Rare>", "<Rare> <Rare>", "<Rare> van <Rare>"]
HEADINGS = ["<Common> <Common>", "<Common> <Common> <Common>", "<Common> <Rare>"]
PHONES = [
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "1-%##-%##-####",
    "0% ## ## ## ##",
    "0%# #### ####",
]
BARE_PHONES = ["%#########", "%##-####", "%## %## ####", "0%##/#######"]
CARDS = [
    "4###.####.####.####",
    "4############",
    "5### #### #### ####",
    "4###-####-####-####",
    "4###############",
]
DATES = [
    "19##-0%-1#",
    "0%/1#/19##",
    "1#.0%.19##",
    "<month> 1#, 19##",
    "% <month> 20##",
    "1#th <month> 19##",
    "%/%/##",
]


class ExampleCase(NamedTuple):
    """Value formats and surrounding text for examples of one PII kind, or for negative examples if `kind` is None."""

    kind: str | None
    formats: list[str]
    leads: list[str]
    check: Callable[[str], bool] = bool
    endings: list[str] = ENDINGS


CASES = [
    ExampleCase(
        "mailbox",
        ["<word> [at] <word> [dot] <tld>", "<word>.<word>##(at)<word>.<tld>"],
        [*NEUTRAL_PREFIXES, "email "],
    ),
    ExampleCase(
        "mailbox",
        ["<word> at <word> dot <tld>", "<word>## at <word> dot <tld>"],
        [*NEUTRAL_PREFIXES, "write to ", "mail: "],
    ),
    ExampleCase(
        None,
        [
            "look at the dot <word>",
            "stop at <word>.<Word> dot <word>",
            "aim at one dot <word>",
        ],
        NEUTRAL_PREFIXES,
    ),
    ExampleCase("telephone", PHONES, NEUTRAL_PREFIXES),
    ExampleCase(
        "telephone",
        PHONES + BARE_PHONES,
        ["call me on ", "Phone: ", "tel. ", "their mobile is ", "fax "],
    ),
    ExampleCase(
        "telephone",
        PHONES + BARE_PHONES,
        ["ring the desk on ", "dial ", "you can reach us at ", "cell no. ", "text "],
    ),
    ExampleCase(None, PHONES + BARE_PHONES, IMPERSONAL_PREFIXES),
    ExampleCase(
        None,
        [*BARE_PHONES, "%## ### ###", "%##.###.###"],
        NEUTRAL_PREFIXES + IMPERSONAL_PREFIXES,
        endings=UNIT_SUFFIXES,
    ),
    ExampleCase(
        None,
        [
            "%######",
            "%#########",
            "%# ### ###",
            "19##-20##",
            "%##.######",
            "## ## # ###",
            "%########",
        ],
        NEUTRAL_PREFIXES,
    ),
    ExampleCase(
        None,
        ["1##.##.1##.%#", "%#.1##.2##.1##", "2##.2##.1#.##", "%.#.####.###"],
        NEUTRAL_PREFIXES + IMPERSONAL_PREFIXES,
    ),
    ExampleCase("ssn", ["%#%-%#-###%", "1##-#%-%###"], NEUTRAL_PREFIXES),
    ExampleCase(
        "ssn",
        ["%#%-%#-###%", "%#%%####%", "%#% %# ###%"],
        ["SSN: ", "my social security number is ", "taxpayer "],
    ),
    ExampleCase(None, ["%#%-%#-###%", "%#%%####%"], IMPERSONAL_PREFIXES),
    ExampleCase(
        "account",
        CARDS,
        [*NEUTRAL_PREFIXES, "my card ", "Visa: "],
        passes_luhn,
        [*ENDINGS, " 12/29", " 08 27 123"],
    ),
    ExampleCase(
        None,
        CARDS,
        NEUTRAL_PREFIXES + IMPERSONAL_PREFIXES,
        lambda value: not passes_luhn(value),
    ),
    ExampleCase(
        None, ["978##########", "################"], [*IMPERSONAL_PREFIXES, "ISBN "]
    ),
    ExampleCase(
        "iban",
        ["DE## #### #### #### #### ##", "GB##WXYZ##############"],
        [*NEUTRAL_PREFIXES, "IBAN "],
        passes_iban_check,
    ),
    ExampleCase(
        None,
        ["XK##########", "AB## #### ####", "RR####################"],
        NEUTRAL_PREFIXES + IMPERSONAL_PREFIXES,
    ),
    ExampleCase(
        "host",
        [
            "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
            "2001:db8::~~~~:~~~~",
            "fe80::~~~~:~~~",
        ],
        NEUTRAL_PREFIXES + HOST_PREFIXES,
    ),
    *[
        ExampleCase(
            None,
            ["1#:%#:%#", "#:#:#", "face::add", "a::b"],
            NEUTRAL_PREFIXES + HOST_PREFIXES,
        )
    ]
    * 2,
    ExampleCase(
        "birthdate",
        DATES,
        ["born on ", "date of birth: ", "DOB ", "my birthday is ", "was born "],
    ),
    ExampleCase(
        "birthdate",
        DATES,
        [
            "born at home on ",
            "birthday, which is ",
            "Birth (day, month, year): ",
            "DOB given as ",
        ],
    ),
    ExampleCase(
        None,
        [*DATES, "<month> 20##"],
        [*NEUTRAL_PREFIXES, "published ", "updated on ", "our meeting is on "],
    ),
    ExampleCase(
        "address",
        ["%# <Word> <street>", "%### <Word> <Word> <street>"],
        [*NEUTRAL_PREFIXES, "lives at ", "ship to "],
    ),
    ExampleCase(
        "address",
        ["%#A <Rare> <street>", "%## W. %#th <street>", "% <Common> <street>"],
        NEUTRAL_PREFIXES + PLACE_PREFIXES,
    ),
    ExampleCase(
        "name", [*FULL_NAMES, *RARE_NAMES, "<Word>", "<Common>"], TITLE_PREFIXES
    ),
    *[
        ExampleCase(
            "name",
            [*FULL_NAMES, *RARE_NAMES, *RARE_NAMES, "<Given>", "<Given>"],
            SALUTATION_PREFIXES,
        )
    ]
    * 3,
    *[
        ExampleCase(
            "name",
            [*FULL_NAMES, "<Given>"],
            [*NEUTRAL_PREFIXES, "Yesterday ", "from ", "to ", "with ", "by ", "of "],
        )
    ]
    * 2,
    *[
        ExampleCase(
            "name",
            ["<Given> <Rare>", "<Given>", *RARE_NAMES],
            NEUTRAL_PREFIXES,
            endings=ACTION_SUFFIXES,
        )
    ]
    * 2,
    *[
        ExampleCase(
            None,
            [*HEADINGS, "<Common>", "<Common>", "Madam"],
            SALUTATION_PREFIXES + NEUTRAL_PREFIXES,
        )
    ]
    * 2,
    *[
        ExampleCase(
            None,
            [*HEADINGS, *RARE_NAMES, "<Rare> <Common>"],
            NEUTRAL_PREFIXES + PLACE_PREFIXES + OBJECT_NAME_PREFIXES,
        )
    ]
    * 3,
    ExampleCase(
        None,
        [*HEADINGS, "<Common>", "She", "They"],
        NEUTRAL_PREFIXES + PLACE_PREFIXES,
        endings=ACTION_SUFFIXES,
    ),
]

_PLACEHOLDER_PATTERN = re.compile("|".join(PLACEHOLDER_VALUES))
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def generate_pii_examples(
    spark: SparkSession, per_case: int = 100, seed: int = 0
) -> DataFrame:
    """Generate `per_case` sentences for each case, as (text, spans, template) rows for `train_pii_model`."""
    rng, rows = Random(seed), []
    for case in CASES * per_case:
        value_format = rng.choice(case.formats)
        template = rng.choice(case.leads)
        while not case.check(
            value := _PLACEHOLDER_PATTERN.sub(
                lambda match: rng.choice(PLACEHOLDER_VALUES[match[0]]), value_format
            )
        ):
            continue
        prefix = rng.choice(OPENINGS) + template
        spans = (
            [(case.kind, len(prefix), len(prefix) + len(value))] if case.kind else []
        )
        rows.append(
            {
                "text": prefix + value + rng.choice(case.endings),
                "spans": spans,
                "template": template,
            }
        )
    schema = pa.schema(
        {"text": pa.string(), "spans": _SPANS_ARROW_TYPE, "template": pa.string()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))

"""Synthetic training data for the secret classifier until reviewed findings exist. No value is a real credential."""

import json
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.dictionary import Dictionary


class ValueFormat(NamedTuple):
    """A generated value's format: `least` to `most` random `pieces`, joined and substituted for %s in `template`."""

    pieces: list[str]
    least: int
    most: int
    template: str = "%s"
    joiner: str = ""


HEX = list(digits + "abcdef")
BASE32 = list(ascii_uppercase + "234567")
BASE62 = list(ascii_letters + digits)
BASE64 = [*BASE62, "+", "/"]

RANDOM_TOKEN_FORMATS = [
    ValueFormat(HEX, 16, 24),
    ValueFormat(HEX, 32, 64),
    ValueFormat(BASE62, 16, 48),
    ValueFormat(BASE64, 22, 86, "%s=="),
]
PASSWORD_FORMATS = [
    ValueFormat([*BASE62, *"!#$%*-_"], 8, 20),
    ValueFormat(list(ascii_lowercase + digits), 8, 20),
    ValueFormat(HEX, 8, 16),
]
VENDOR_KEY_FORMATS = [
    ValueFormat(BASE32, 16, 16, "AKIA%s"),
    ValueFormat(list(ascii_uppercase + digits), 16, 16, "ASIA%s"),
    ValueFormat(BASE62, 36, 36, "ghp_%s"),
    ValueFormat([*BASE62, "-"], 40, 50, "xoxb-%s"),
    ValueFormat(BASE62, 24, 48, "sk_live_%s"),
    ValueFormat(BASE62, 35, 35, "AIza%s"),
    ValueFormat([*BASE62, "."], 90, 200, "eyJ%s"),
    ValueFormat(
        BASE64, 100, 400, "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----"
    ),
]
PLACEHOLDER_FORMATS = [
    ValueFormat(["x"], 6, 32),
    ValueFormat(["*"], 6, 16),
    ValueFormat(["X"], 16, 16, "AKIA%s"),
]
NUMBER_FORMATS = [
    ValueFormat(list(digits), 6, 9),
    ValueFormat(list(digits), 1, 4, "0x000%s"),
]

# Context before a value: config assignments, prose, and credential keywords used in a non-secret sense.
PASSWORD_ASSIGNMENT_PREFIXES = [
    "password=",
    "DB_PASSWORD: ",
    'passphrase = "',
    "pwd='",
    '"userPassword": "',
    "db://app:",
]
PASSWORD_PROSE_PREFIXES = ["my password is ", "The passphrase is ", "Password: "]
SECRET_ASSIGNMENT_PREFIXES = [
    *PASSWORD_ASSIGNMENT_PREFIXES[::2],
    'token = "',
    "api_key='",
    '"client_secret": "',
    "Bearer ",
    "SECRET_KEY=",
    "db://app:",
]
NON_SECRET_PREFIXES = [
    "sorted(rows, key=",
    "Key: ",
    "the secret: ",
    "next_token = ",
    "auth=",
    "primary key: ",
    "KEY_NAME = '",
]
IDENTIFIER_PREFIXES = [
    "commit ",
    "sha256: ",
    'checksum = "',
    "request_id=",
    'ETag: "',
    "public_key: ",
    "uuid ",
]
PROSE_PREFIXES = [
    "",
    "and then we saw ",
    "it is called ",
    "see ",
    "(",
    "at the end of\n",
    "raise ",
    "self.",
    "import ",
]

# Context after a value.
ENDINGS = [
    "",
    '"',
    "\n",
    " and so on",
    '";\n',
    ". After that",
    " or write to me@example.org",
]
DISCLAIMERS = ['" # dummy value', " (just a sample)", "' // fake"]

SETTINGS_PATHS = [".env", "config/prod.yaml", "deploy/app.properties"]
HARMLESS_PATHS = ["tests/test_login.py", "docs/setup.md", "package-lock.json"]
OTHER_PATHS = ["", "web", "src/main.py", "forum/thread"]
ALL_PATHS = SETTINGS_PATHS + HARMLESS_PATHS + OTHER_PATHS

# Examples use the dictionary's most common words, sampled with a stride of WORD_STEP.
COMMON_WORDS, WORD_STEP = 12_000, 24

_EXAMPLE_SPECS_SCHEMA = (
    "array<struct<is_secret boolean, pieces array<string>, least int, most int, template string, joiner string,"
    " before array<string>, after array<string>, path array<string>>>"
)


def _build_cases(dictionary: Dictionary) -> list[tuple]:
    """Build (is_secret, formats, prefixes, suffixes, paths) cases, whose options are later combined at random."""
    words = [
        word for word in dictionary.words[:COMMON_WORDS:WORD_STEP] if len(word) > 3
    ]
    title_words = [*map(str.title, words)]
    upper_words = [*map(str.upper, words)]
    # Drop vowels to mimic the out-of-dictionary abbreviations found in source code.
    code_words = words[::2] + [
        word[0] + re.sub("[aeiou]", "", word[1:]) for word in words[1::2]
    ]
    identifier_formats = [
        *(ValueFormat(code_words, 2, 4, joiner=joiner) for joiner in "_."),
        *(
            ValueFormat(code_words, 1, 2, template, "_")
            for template in ("_%s", "self._%s", "%s_32", "%s[0]", "get(%s", "%s()")
        ),
        *(
            ValueFormat(title_words, 2, 5, template)
            for template in ("%s", "get%s", "HTTP%s", "%sKey", "%s256")
        ),
        *(
            ValueFormat([*map(str.upper, code_words)], 2, 5, template, "_")
            for template in ("%s", "%s_V2")
        ),
        ValueFormat([*words[::9], "v2", "2024", "01"], 3, 7, joiner="/"),
    ]
    placeholder_formats = [
        *(
            ValueFormat(words, 1, 2, template, "_")
            for template in ("your_%s_here", "<%s>", "%s_password", "my%skey")
        ),
        *(
            ValueFormat(upper_words, 1, 2, template, "_")
            for template in ("${%s}", "[%s]", "$%s")
        ),
        *PLACEHOLDER_FORMATS,
    ]
    word_formats = [
        ValueFormat(vocab, 1, max_words)
        for vocab in (words, title_words, upper_words, code_words)
        for max_words in (1, 2)
    ]
    user_password_formats = [
        *(ValueFormat(words, 3, 5, joiner=joiner) for joiner in ("", "", "-")),
        *(
            ValueFormat(vocab, 1, 2, template)
            for vocab in (words, title_words)
            for template in ("%s7", "%s123", "%s1984!", "%s4#q")
        ),
    ]
    secret_paths = SETTINGS_PATHS + OTHER_PATHS
    bare_token_formats = [
        *RANDOM_TOKEN_FORMATS,
        *identifier_formats,
        ValueFormat(list(digits), 16, 24),
        ValueFormat([*HEX, "-"], 36, 36),
    ]
    bare_token_formats.append(ValueFormat(words, 3, 6, "%s-2023", "-"))
    benign_formats = [
        *word_formats,
        *NUMBER_FORMATS,
        *(ValueFormat(words, 2, 3, joiner=joiner) for joiner in ("", "-")),
    ]
    return [
        (
            True,
            RANDOM_TOKEN_FORMATS * 2,
            SECRET_ASSIGNMENT_PREFIXES,
            ENDINGS,
            ALL_PATHS,
        ),
        (
            True,
            (RANDOM_TOKEN_FORMATS + PASSWORD_FORMATS) * 2,
            SECRET_ASSIGNMENT_PREFIXES
            + PASSWORD_ASSIGNMENT_PREFIXES
            + PASSWORD_PROSE_PREFIXES,
            ENDINGS,
            secret_paths,
        ),
        (
            True,
            user_password_formats,
            PASSWORD_ASSIGNMENT_PREFIXES + PASSWORD_PROSE_PREFIXES,
            ENDINGS,
            secret_paths,
        ),
        (
            True,
            VENDOR_KEY_FORMATS,
            SECRET_ASSIGNMENT_PREFIXES
            + IDENTIFIER_PREFIXES
            + PROSE_PREFIXES
            + PROSE_PREFIXES,
            ENDINGS,
            ALL_PATHS,
        ),
        (
            False,
            PASSWORD_FORMATS,
            SECRET_ASSIGNMENT_PREFIXES,
            DISCLAIMERS,
            HARMLESS_PATHS,
        ),
        (
            False,
            placeholder_formats + identifier_formats,
            SECRET_ASSIGNMENT_PREFIXES + NON_SECRET_PREFIXES,
            ENDINGS + DISCLAIMERS,
            ALL_PATHS,
        ),
        (
            False,
            word_formats,
            PASSWORD_ASSIGNMENT_PREFIXES + PASSWORD_PROSE_PREFIXES,
            ENDINGS,
            ALL_PATHS,
        ),
        (False, benign_formats, NON_SECRET_PREFIXES, ENDINGS, ALL_PATHS),
        (False, RANDOM_TOKEN_FORMATS, IDENTIFIER_PREFIXES, ENDINGS, ALL_PATHS),
        (False, bare_token_formats, PROSE_PREFIXES, ENDINGS, ALL_PATHS),
    ]


def generate_secret_examples(
    spark: SparkSession,
    dictionary: Dictionary,
    rows_per_format: int = 80,
    seed: int = 0,
) -> DataFrame:
    """Generate `rows_per_format` random findings (value, before, after, path, is_secret) per format of each case."""

    def random_int(upper_bound: Column, salt: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", salt), upper_bound).cast("int")

    def random_choice(array_col: str, salt: Column) -> Column:
        return F.get(array_col, random_int(F.size(array_col), salt))

    specs = [
        value_format._asdict()
        | {"is_secret": is_secret, "before": prefixes, "after": suffixes, "path": paths}
        for is_secret, formats, prefixes, suffixes, paths in _build_cases(dictionary)
        for value_format in formats
    ]
    spec = F.get(
        F.from_json(F.lit(json.dumps(specs)), _EXAMPLE_SPECS_SCHEMA),
        (F.col("id") % len(specs)).cast("int"),
    )
    specs_df = spark.range(rows_per_format * len(specs), numPartitions=1).select(
        "id", F.inline(F.array(spec))
    )
    length = F.col("least") + random_int(
        F.col("most") - F.col("least") + 1, F.lit("length")
    )
    pieces = F.transform(
        F.sequence(F.lit(1), length), lambda i: random_choice("pieces", i)
    )
    value = F.replace(
        "template", F.lit("%s"), F.call_function("array_join", pieces, F.col("joiner"))
    )
    context_cols = (
        random_choice(name, F.lit(name)).alias(name)
        for name in ("before", "after", "path")
    )
    return specs_df.select(value.alias("value"), *context_cols, "is_secret")

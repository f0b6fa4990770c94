"""Regex-based candidate generation and feature extraction for PII detection.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

import ipaddress
from collections.abc import Callable, Container, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

CONTEXT_CHARACTERS = 40

# Context words suggesting that a number or name belongs to a person or to an object, respectively.
PERSONAL_WORDS = "my|me|his|her|their|your|our|patient|customer|employee|contact"
IMPERSONAL_WORDS = (
    "order|invoice|part|serial|isbn|sku|version|build|ticket|tracking|model|total|published|released|updated|page|code"
    "|cost|costs|price|sum|budget|population|package|product|project|file|company|brand|chapter|title|item|batch"
    "|reference"
)

# Words that directly precede or follow a person's name.
TITLES = "Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Sir|Officer|Nurse"
SALUTATION_WORDS = (
    "dear|hi|hello|hey|thanks|regards|sincerely|cheers|signed|contact|ask|tell|call|meet|met|email|cc|attn"
    "|name|name is|named|I am|I'm|patient|author|colleague|friend|neighbor|tenant|owner"
)
ACTION_WORDS = "said|says|wrote|writes|asked|told|called|replied|lives|works|was born|will call|signed"

# Words that directly precede a place or object name, and units that directly follow an amount.
PLACE_CUE_WORDS = "in|at|near|the|a|an|of|on|using|via"
UNIT_WORDS = "euros?|dollars?|pounds?|yen|eur|usd|gbp|units?|items?|people|views|bytes|tons?|km|miles|kg|points|copies"

# Common given names in several languages.
GIVEN_NAMES = frozenset(
    """Aaron Adam Ahmed Aisha Alan Alex Alexander Ali Alice Amanda Amy Ana Andrea Andrew Angela Anna Anne Anthony
    Antonio Barbara Ben Benjamin Bob Brian Carlos Carmen Carol Catherine Charles Charlotte Chen Chris Christopher
    Claire Daniel David Deborah Diana Diego Donald Edward Elena Elizabeth Emily Emma Eric Eva Fatima Francisco Frank
    Gabriel Gary George Hannah Hans Helen Henry Hiroshi Ian Isabel Ivan Jack Jacob James Jane Jason Javier Jean
    Jennifer Jessica Joe John Jonathan Jorge Jose José Joseph Joshua Juan Julia Julie Karen Kate Kenneth Kevin Klaus
    Laura Linda Lisa Louis Lucas Lucy Luis Manuel Marco Margaret Maria María Marie Martin Mary Matthew Mei Melissa
    Michael Michelle Miguel Mike Mohammed Muhammad Nancy Natalia Nicholas Nicole Noah Olga Oliver Olivia Omar Pablo
    Patricia Patrick Paul Pedro Peter Pierre Priya Rachel Raj Rebecca Richard Robert Ryan Sam Samuel Sandra Sara Sarah
    Scott Sofia Sophie Stefan Stephanie Stephen Steven Susan Thomas Timothy Tom Victor Wei William Yuki""".split()
)

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
STREET_TYPES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way|Place|Terrace|Square|Parkway|Circle|Crescent"
    "|Close"
)

_DAY = "[0-9]{1,2}(?:st|nd|rd|th)?"
_NAME_WORD = rf"(?!(?:{TITLES})\b)(?:Mc|Mac|O')?\p{{Lu}}\p{{Ll}}{{1,20}}\b"
_NAME_CONTINUATION = rf"(?:(?:-| (?:\p{{Lu}}\. |van |von |de )?){_NAME_WORD})"
_NAME_PREFIX = rf"\b(?:{TITLES}|(?i:{SALUTATION_WORDS}))[.,:]?\s"

# A single capitalized word is a name candidate if it is next to a cue word or is a known given name mid-sentence.
_SINGLE_NAME = rf"{_NAME_WORD}(?= (?:{ACTION_WORDS})\b)|(?<={_NAME_PREFIX}){_NAME_WORD}|(?<=[\p{{Ll}},] )\L<given_names>\b"

_DIGIT_GROUP = regex.compile("[0-9]+")


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_GROUP.findall(value))


def passes_luhn(value: str) -> bool:
    """Return whether the digits in `value` pass the Luhn checksum used by payment cards."""
    weighted = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(_extract_digits(value)))
    )
    return sum(number // 10 + number % 10 for number in weighted) % 10 == 0


def passes_iban_check(value: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    iban = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (part.lstrip("0") for part in value.split("."))
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _make_digit_validator(pattern: str) -> Callable[[str], bool]:
    compiled = regex.compile(pattern)
    return lambda value: bool(compiled.fullmatch(_extract_digits(value)))


class CandidateGenerator(NamedTuple):
    """Matching rules that generate candidate spans for one PII kind."""

    kind: str
    trigger: str  # Cheap prefilter regex. Texts that do not match it are skipped.
    pattern: str
    check: Callable[[str], bool] = bool
    cues: str = "(?!)"  # Context words that indicate this kind.


# These kinds are always PII if they pass validation. Matches are leftmost and non-overlapping.
CERTAIN_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", r"[0-9]\.[0-9]+\.", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: 14 <= len(_extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
)

# These kinds are matched at every possible start offset, and the validation result is just one classifier feature.
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "mailbox",
        r"(?i)[\[( ]dot[\]) ]|[\[(]at[\])]",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{2,63}+){1,4}",
        lambda value: bool(
            regex.search(r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$", value)
        ),
        "mail|email|write|reach",
    ),
    CandidateGenerator(
        "telephone",
        "[0-9]",
        r"(?<![\w+(])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){5,12}(?!\w)",
        _make_digit_validator("1?[2-9][0-9]{9}|0[1-9][0-9]{8,9}"),
        "phone|telephone|tel|call|ring|dial|reach|mobile|cell|landline|fax|text",
    ),
    CandidateGenerator(
        "ssn",
        "[0-9]",
        r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b",
        _make_digit_validator("(?!000|666|9)...(?!00)..(?!0000)...."),
        "ssn|social security|taxpayer",
    ),
    CandidateGenerator(
        "account",
        "[0-9]",
        r"\b[0-9]{4}(?:[ .-]?[0-9]){9,12}\b",
        passes_luhn,
        "card|visa|mastercard|amex|account",
    ),
    CandidateGenerator(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        passes_iban_check,
        "iban|bank|account|transfer",
    ),
    CandidateGenerator(
        "host",
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b",
        _is_ipv6,
        "ip|host|from",
    ),
    CandidateGenerator(
        "birthdate",
        "[0-9]",
        r"\b(?:[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}"
        rf"|(?:{_DAY} )?(?:{MONTHS})[a-z]{{0,6}}(?: {_DAY},)? [0-9]{{4}})\b",
        cues="born|birth|birthday|dob",
    ),
    CandidateGenerator(
        "address",
        "[0-9][A-Za-z]{0,2} [A-Z]",
        r"\b[0-9]{1,5}[A-Za-z]?(?: (?:\p{Lu}\p{Ll}{0,20}\.?|[0-9]{1,3}[snrt][tdh])){1,3}"
        + rf" (?:{STREET_TYPES})\b",
        cues="live|lives|address|home|ship|deliver",
    ),
    CandidateGenerator(
        "name",
        r"\p{Lu}\p{Ll}",
        rf"(?=\p{{Lu}})\b(?:{_NAME_WORD}{_NAME_CONTINUATION}{{1,2}}|{_SINGLE_NAME})",
        cues=TITLES,
    ),
)

KINDS = tuple(generator.kind for generator in CERTAIN_GENERATORS + AMBIGUOUS_GENERATORS)


class Candidate(NamedTuple):
    """A candidate span and its validation result. `text` is the index of the source text in the batch."""

    text: int
    start: int
    end: int
    kind: str
    valid: bool


def generate_candidates(
    texts: pa.Array, generators: tuple[CandidateGenerator, ...], overlapped: bool
) -> Iterator[Candidate]:
    """Yield a candidate for each generator match in a batch of texts."""
    texts_by_trigger = {}
    for kind, trigger, pattern, validate, _ in generators:
        if trigger not in texts_by_trigger:
            indices = pc.indices_nonzero(pc.match_substring_regex(texts, trigger))
            texts_by_trigger[trigger] = list(
                zip(indices.to_pylist(), texts.take(indices).to_pylist())
            )
        find_matches = regex.compile(
            pattern, given_names=GIVEN_NAMES, ignore_unused=True
        ).finditer
        for text_idx, text in texts_by_trigger[trigger]:
            for match in find_matches(text, overlapped=overlapped):
                yield Candidate(text_idx, *match.span(), kind, validate(match[0]))


def _last_match_pattern(words: str) -> regex.Pattern:
    return regex.compile(rf"(?ri)\b(?:{words})\b")


_CUE_PATTERNS = {
    generator.kind: _last_match_pattern(generator.cues)
    for generator in AMBIGUOUS_GENERATORS
}
_PERSONAL = _last_match_pattern(PERSONAL_WORDS)
_IMPERSONAL = _last_match_pattern(IMPERSONAL_WORDS)
_RUNS_IN = regex.compile(r"[0-9][ ./:)-]{1,2}$")
_RUNS_ON = regex.compile(r"[ ./:-][0-9]")

_PREFIX_PATTERNS = [
    regex.compile(rf"(?ri)\b(?:{words})[.,:]?\s\Z")
    for words in (TITLES, SALUTATION_WORDS, PLACE_CUE_WORDS)
]
_SUFFIX_PATTERNS = [
    regex.compile(rf"(?i) (?:{words})\b") for words in (ACTION_WORDS, UNIT_WORDS)
]
_CAPITALIZED = regex.compile(r"\p{Lu}\p{L}+")

FEATURE_COUNT = len(AMBIGUOUS_GENERATORS) + 26


def features(
    text: str, candidate: Candidate, common_words: Container[str]
) -> list[float]:
    """Return a candidate's kind, format and context features, in that order.

    `common_words` contains words that usually appear in lowercase.
    """
    value = text[candidate.start : candidate.end]
    left_context = text[max(candidate.start - CONTEXT_CHARACTERS, 0) : candidate.start]
    right_context = text[candidate.end : candidate.end + CONTEXT_CHARACTERS]
    group_lengths = [len(group) for group in _DIGIT_GROUP.findall(value)] or [0]

    def score_proximity(pattern: regex.Pattern) -> float:
        match = pattern.search(left_context)
        return 1 / (1 + len(left_context) - match.end()) if match else 0

    kind_one_hot = [
        candidate.kind == generator.kind for generator in AMBIGUOUS_GENERATORS
    ]
    format_features = [
        candidate.valid,
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
    ]
    separator_counts = [
        value.count(" "),
        value.count("-"),
        value.count("."),
        value.count("/"),
        value.count("(") + value.count("["),
    ]
    cue_scores = [
        score_proximity(_CUE_PATTERNS[candidate.kind]),
        score_proximity(_PERSONAL),
        score_proximity(_IMPERSONAL),
    ]
    boundary_flags = [
        bool(_CUE_PATTERNS[candidate.kind].search(right_context)),
        bool(_RUNS_IN.search(left_context)),
        bool(_RUNS_ON.match(right_context)),
    ]
    neighbor_flags = [
        *(bool(pattern.search(left_context)) for pattern in _PREFIX_PATTERNS),
        *(bool(pattern.match(right_context)) for pattern in _SUFFIX_PATTERNS),
    ]
    words = _CAPITALIZED.findall(value) or [""]
    is_common = [
        word.lower() in common_words and word not in GIVEN_NAMES for word in words
    ]
    lexical_flags = [
        words[0] in GIVEN_NAMES,
        is_common[0],
        is_common[-1],
        all(is_common),
    ]
    return (
        kind_one_hot
        + format_features
        + separator_counts
        + lexical_flags
        + cue_scores
        + boundary_flags
        + neighbor_flags
    )

"""Word lists from the vocabularies of tokenizers, and how much of a string they cover, in built-in functions."""

import json
import re
import zlib
from pathlib import Path
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.llm.bpe_vocabulary import BYTE_SYMBOLS
from hearthline.llm.frames import bind_once

# A string is cut into parts at changes of case and at other signs, and longer runs into parts of 64 letters.
WORD_PART_PATTERN = "[A-Za-z][a-z]{2,63}|[A-Z]{3,64}"

# Words of three letters arise by chance too often, so they count only as a whole part.
SHORTEST_INNER_WORD, LONGEST_WORD = 4, 14

WORDS_PER_BUCKET = 8


def common_words(path: str) -> frozenset[str]:
    """The words that a cased byte-level tokenizer.json file ranks higher in lower case, as it does no names."""
    ids = json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
    words = {
        token[1:]: number
        for token, number in ids.items()
        if token.startswith(BYTE_SYMBOLS[ord(" ")])
    }
    return frozenset(
        word
        for word in words
        if word.islower() and words[word] < words.get(word.title(), len(ids))
    )


class Dictionary(NamedTuple):
    """Words of lower-case ASCII letters, the most common first."""

    words: tuple[str, ...] = ()

    @classmethod
    def from_vocabulary(cls, path: str) -> Self:
        """The tokens that end a word in a tokenizer.json file whose model marks word ends."""
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        word = re.compile(
            rf"([a-z]{{3,{LONGEST_WORD}}}){re.escape(model['end_of_word_suffix'])}"
        )
        found = map(word.fullmatch, sorted(model["vocab"], key=model["vocab"].get))
        return cls(tuple(match[1] for match in found if match))

    def knows(self, word: Column) -> Column:
        """Whether a word is in the dictionary. The hash table becomes a constant of the plan."""
        buckets = [" "] * (len(self.words) // WORDS_PER_BUCKET + 1)
        for own in self.words:
            buckets[zlib.crc32(own.encode()) % len(buckets)] += f"{own} "
        place = (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
        bucket = F.get(F.split(F.lit(",".join(buckets)), ","), place)
        return F.contains(bucket, F.concat(F.lit(" "), word, F.lit(" ")))

    def readings(self, text: Column) -> Column:
        """For each part of a text: how many `words` and `letters` are found by always taking the longest next word."""

        def progress(reach: Column, words: Column, letters: Column) -> Column:
            return F.struct(
                reach.alias("reach"), words.alias("words"), letters.alias("letters")
            )

        def read(part: Column) -> Column:
            size = F.length(part)
            shortest = F.least(size, F.lit(SHORTEST_INNER_WORD))

            def step(so_far: Column, start: Column) -> Column:
                def advanced(length: Column) -> Column:
                    further = progress(
                        start + length, so_far["words"] + 1, so_far["letters"] + length
                    )
                    return F.nvl2(length, further, so_far)

                lengths = F.sequence(
                    shortest, F.least(size - start, F.lit(LONGEST_WORD))
                )
                longest = F.array_max(
                    F.filter(
                        lengths,
                        lambda own: self.knows(F.substring(part, start + 1, own)),
                    )
                )
                return F.when(start < so_far["reach"], so_far).otherwise(
                    bind_once(longest, advanced)
                )

            return F.aggregate(
                F.sequence(F.lit(0), size - shortest), progress(*[F.lit(0)] * 3), step
            )

        return F.transform(
            F.transform(
                F.regexp_extract_all(text, F.lit(WORD_PART_PATTERN), 0),
                lambda part: F.lower(part),
            ),
            read,
        )

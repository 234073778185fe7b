"""Generate labelled training examples for the tagger by injecting synthetic PII into real texts.

Each injected value is introduced once by a cue and may repeat without one. Negative examples with
the same formats also repeat but never have a cue, so the tagger cannot rely on format alone. Cues
are also inserted before ordinary words, as in "the key is that", so it cannot rely on cues alone.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from itertools import chain, pairwise, zip_longest
from typing import NamedTuple

from coterie.llm.lexicon import COPULAS, CUES, FUNCTION_WORDS, GIVEN_NAMES
from coterie.llm.patterns import Span
from coterie.llm.skip_chain import UNSURE

# Cue group -> (PII kind, separators between cue and value); * is a placeholder for a copula.
CUE_TEMPLATES = {
    "title": ("person", (". ", " ")),
    "role": ("person", (": ", " * ")),
    "password": ("secret", (' = "', " = ", ": ", "=", " * ")),
    "key": ("secret", (' = "', " = ", ": ", "=", " * ")),
    "identifier": ("identifier", (": ", ". ", " ", " * ")),
}
# Separators between a cue and a non-PII word.
SEPARATORS = (
    *(" * ", " * ", " * ", " ", ". ", ": ", "=", " = ", ' = "'),
    *(", ", ' "', "_", ".", "\n", ":\n", ".\n"),
)
# Formats of phone, insurance, passport and bank numbers: 9 is a digit, A an uppercase letter.
IDENTIFIER_MASKS = (
    "999-999-9999",
    "999 999 9999",
    "999-99-9999",
    "9999 999999",
    "9999999999",
    "A99999999",
    "AA99999999999999999999",
)
SECRET_ALPHABETS = ("0123456789abcdef", string.ascii_letters + string.digits)
# Scripts without letter case: Hebrew, Arabic and Chinese.
CASELESS_ALPHABETS = tuple(
    "".join(map(chr, range(first, first + 19))) for first in (0x5D0, 0x627, 0x4E00)
)
# Fraction of passwords that are plain words, and of names written in a caseless script.
PLAIN_PASSWORDS, CASELESS_NAMES = 0.5, 0.15
# Fraction of names with a well-known given name, and the fraction of those with no other cue.
WELL_KNOWN_NAMES, BARE_NAMES = 0.35, 0.7
VALUES_PER_TEXT = 3
DECOYS_PER_TEXT = 2
FALSE_ALARMS_PER_TEXT = 8
ENDINGS = ("", "", "", ",", ".", "!", "\n", ".\n")
# Matches possible real PII: a word with an uppercase letter or digit after a cue or given name.
POSSIBLE_PII_PATTERN = re.compile(
    rf"\b(?i:{'|'.join(chain(*CUES.values(), GIVEN_NAMES))})\W+"
    rf"(?:(?:{'|'.join(COPULAS)})\W+)?(?=[^\WA-Z0-9]*[A-Z0-9])(\w+)"
)


class _Mention(NamedTuple):
    before: str
    value: str
    after: str
    kind: str | None


def plant(text: str) -> tuple[str, list[Span]]:
    """Inject synthetic PII and negatives into ``text``, and return the new text and its PII spans.

    Possible PII already in the text is labelled ``UNSURE`` so that the tagger does not learn to
    ignore it. The output is deterministic for a given text.
    """
    rng = random.Random(text)
    words = text.split(" ")
    mentions = [m for _ in range(VALUES_PER_TEXT) for m in _generate_pii_mentions(rng)]
    mentions += [
        m for _ in range(DECOYS_PER_TEXT) for m in _generate_uncued_negatives(rng)
    ]
    mentions += [
        m
        for _ in range(FALSE_ALARMS_PER_TEXT)
        for m in _generate_cued_negatives(rng, words)
    ]
    rng.shuffle(mentions)
    positions = sorted(rng.randrange(len(words)) for _ in mentions)
    bounds = pairwise([0, *positions, len(words)])
    passages = [" ".join([*words[low:high], ""]) for low, high in bounds]
    parts, spans, offset = [], [], 0
    for passage, mention in zip_longest(passages, mentions):
        unsure_spans = (
            match.span(1) for match in POSSIBLE_PII_PATTERN.finditer(passage)
        )
        spans += [
            Span(UNSURE, offset + start, offset + end) for start, end in unsure_spans
        ]
        parts.append(passage)
        if mention:
            before, value, after, kind = mention
            start = offset + len(passage) + len(before)
            spans += [Span(kind, start, start + len(value))] if kind else []
            parts[-1] += f"{before}{value}{after}{rng.choice(ENDINGS)} "
        offset += len(parts[-1])
    return "".join(parts).removesuffix(" "), spans


def _generate_pii_mentions(rng: random.Random) -> Iterator[_Mention]:
    group = rng.choice(["title", *CUE_TEMPLATES])
    kind, separators = CUE_TEMPLATES[group]
    value, *variants = _generate_value_variants(rng, group)
    is_well_known = kind == "person" and variants and rng.random() < WELL_KNOWN_NAMES
    if is_well_known:
        value = f"{rng.choice(GIVEN_NAMES).title()} {variants[0]}"
    if is_well_known and rng.random() < BARE_NAMES:
        yield _Mention("", value, "", kind)
    else:
        yield _build_cued_mention(rng, group, rng.choice(separators), value, kind)
    for _ in range(rng.randint(0, 4)):
        yield _Mention("", rng.choice([value, *variants]), "", kind)


def _generate_uncued_negatives(rng: random.Random) -> Iterator[_Mention]:
    variants = _generate_value_variants(rng, rng.choice(list(CUE_TEMPLATES)))
    return (
        _Mention("", rng.choice(variants), "", None) for _ in range(rng.randint(1, 8))
    )


def _generate_cued_negatives(
    rng: random.Random, words: list[str]
) -> Iterator[_Mention]:
    """Yield a cue followed by a non-PII value, then zero or more repeats of that value."""
    group = rng.choice(list(CUE_TEMPLATES))
    separator = rng.choice(SEPARATORS)
    kind, pii_separators = CUE_TEMPLATES[group]
    function_word = rng.choice(FUNCTION_WORDS)
    candidates = [function_word, function_word.title()]
    if group != "password" or separator not in pii_separators:
        candidates += [
            _random_string(rng, 3),
            _random_string(rng, 3),
            str(rng.randrange(300)),
        ]
    if kind == "identifier" or group == "key" or separator not in pii_separators:
        candidates += 2 * [_random_string(rng, 3).title()]
    repeated_words = [word for word in rng.choices(words, k=3) if words.count(word) > 1]
    candidates += [word for word in repeated_words if re.fullmatch("[a-z]+", word)]
    value = rng.choice(candidates)
    yield _build_cued_mention(rng, group, separator, value, None)
    yield from rng.choice([0, 0, 1, 3]) * [_Mention("", value, "", None)]


def _build_cued_mention(
    rng: random.Random, group: str, separator: str, value: str, kind: str | None
) -> _Mention:
    cue = rng.choice(CUES[group])
    cue = cue.title() if (kind and group == "title") or rng.random() < 0.4 else cue
    closing_quote = '"' * separator.endswith('"')
    return _Mention(
        cue + separator.replace("*", rng.choice(COPULAS)), value, closing_quote, kind
    )


def _random_string(
    rng: random.Random, min_len: int, alphabet: str = string.ascii_lowercase + "é"
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_len, 12)))


def _generate_value_variants(rng: random.Random, group: str) -> list[str]:
    """Return a synthetic value for a cue ``group``, followed by any variants for later mentions."""
    if group == "password" and rng.random() < PLAIN_PASSWORDS:
        return [_random_string(rng, 5, string.ascii_lowercase)]
    if group in ("password", "key"):
        chars = rng.choices(
            rng.choice(SECRET_ALPHABETS), k=rng.randint(5, rng.choice([12, 48]))
        )
        return ["".join(chars) + rng.choice(string.digits)]
    if group == "identifier":
        alphabets = {"9": string.digits, "A": string.ascii_uppercase}
        return [
            "".join(
                rng.choice(alphabets.get(c, c)) for c in rng.choice(IDENTIFIER_MASKS)
            )
        ]
    if rng.random() < CASELESS_NAMES:
        return [_random_string(rng, 3, rng.choice(CASELESS_ALPHABETS))]
    given, family = (_random_string(rng, min_len).title() for min_len in (3, 4))
    inflected = [f"{family}s"] if len(family) > 4 else []
    return [
        rng.choice([f"{given} {family}", family]),
        family,
        family,
        family.lower(),
        *inflected,
    ]

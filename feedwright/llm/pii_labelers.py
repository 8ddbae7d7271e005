"""Recognizers for candidate PII spans, and labeling functions that vote on them: +1 (PII), -1 (not PII) or 0 (abstain)."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "name")
_CONTEXT_CHARS = 40

# Common given and family names in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """Alice Ana Anna Barbara Bob Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma François Helga
    James Jane Javier Jean Jennifer Jessica John José Joseph Juan Jürgen Klaus Laura Linda Lucía Marie Mary María
    Michael Miguel Monika Nathalie Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan Thomas Ursula
    William Wolfgang""".split()
)
FAMILY_NAMES = frozenset(
    """Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer García González Johnson Jones
    López Martin Martínez Meyer Miller Moreau Müller Petit Pérez Rodríguez Schmidt Schneider Smith Sánchez Taylor Wagner
    Weber Williams Wilson""".split()
)
# Institution, location and placeholder words that indicate a false positive.
IMPERSONAL_WORDS = frozenset(
    """airport avenue changeme college company corporation example false foundation general hospital inc institute
    license ltd none null placeholder public redacted required road school street true university""".split()
)
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

_SECRET_NAME_PATTERN = (
    r"password|passwd|passphrase|secret|token|api[_-]?key|access[_-]?key"
)
_TITLE_PATTERN = r"Mr|Mrs|Ms|Mx|Dr|Prof|Mme|Herr|Frau|Sr|Sra"
_CUES = {
    "email": r"e-?mail|contact|write to",
    "ip": r"ip|host|address|server",
    "card": r"card|visa|mastercard|payment",
    "phone": r"call|phone|tel|mobile|fax|telefon|téléphone|teléfono",
    "ssn": r"ssn|social security",
    "iban": r"iban|account|konto|compte|cuenta",
    "secret": f"{_SECRET_NAME_PATTERN}|key|bearer|credentials?",
}
_CUE_BEFORE_PATTERNS = {
    kind: regex.compile(rf"(?i)(?<!\pL)(?:{cues})(?:\W+\w+){{0,2}}\W*$")
    for kind, cues in _CUES.items()
}
# Capitalised words are common, so a name cue must immediately precede the span.
_CUE_BEFORE_PATTERNS["name"] = regex.compile(
    rf"(?i)(?<!\pL)(?:{_TITLE_PATTERN}|name(?: is)?|dear|signed(?: by)?|regards)\W+$"
)
_COUNTER_CUE_PATTERN = regex.compile(
    r"(?i)\b(?:version|release|isbn|order|invoice|serial|commit|sha\d*|md5|checksum|hash)\W*$"
)
_API_KEY_PATTERN = regex.compile(
    r"A[KS]IA[A-Z0-9]{16}|gh[po]_\w{36}|AIza[\w-]{35}|(?:sk|glpat|xox[bp])[-_][\w-]{20,}"
)
_WORD_PATTERN = regex.compile(r"\w+")


def _extract_digits(span: str) -> str:
    return "".join(filter(string.digits.__contains__, span))


def _is_ip(span: str) -> bool:
    return all(
        len(octet := digits.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for digits in span.split(".")
    )


def _is_card(span: str) -> bool:
    digits = _extract_digits(span)
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(value % 10 + value // 10 for value in luhn_terms) % 10 == 0
    )


def _is_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


@dataclass(frozen=True)
class PatternRecognizer:
    """Regex recognizer for one kind of PII, applied only to texts that match the cheap ``trigger`` prefilter.

    ``well_formed`` validates a span against the kind's strict format, if it has one. If ``certain`` is set,
    validation overrides the votes: valid spans are always reported as PII, and invalid spans never are.
    """

    kind: str
    trigger: str
    pattern: str
    well_formed: Callable[[str], bool] | None = None
    certain: bool = False
    overlapped: bool = False


_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
# Lookbehinds in the first two patterns skip positions that cannot start a leftmost match, keeping matching linear on long runs.
RECOGNIZERS = (
    PatternRecognizer(
        kind="email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        well_formed=lambda span: True,
        certain=True,
    ),
    PatternRecognizer(
        kind="ip",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        well_formed=_is_ip,
        certain=True,
    ),
    PatternRecognizer(
        kind="card",
        trigger=r"[0-9](?:[ -]?[0-9]){11}",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        well_formed=_is_card,
        certain=True,
    ),
    PatternRecognizer(
        kind="phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=lambda span: 9 <= len(_extract_digits(span)) <= 15,
        certain=True,
    ),
    PatternRecognizer(
        kind="phone",
        trigger=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        well_formed=lambda span: _extract_digits(span)[0] not in "01",
    ),
    PatternRecognizer(
        kind="ssn",
        trigger=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        well_formed=_is_ssn,
    ),
    PatternRecognizer(
        kind="iban",
        trigger=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        well_formed=_is_iban,
    ),
    PatternRecognizer(
        kind="secret",
        trigger="[:=]",
        pattern=rf"""(?i)(?:{_SECRET_NAME_PATTERN})["']? ?[:=] ?["']?\K[^\s"',;<>]{{6,}}+""",
    ),
    PatternRecognizer(
        kind="secret",
        trigger="|".join(KEY_PREFIXES),
        pattern=rf"(?<![\w-])(?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9_-]{{12,}}+",
        well_formed=lambda span: bool(_API_KEY_PATTERN.fullmatch(span)),
    ),
    PatternRecognizer(
        kind="name",
        trigger=rf"(?:{_TITLE_PATTERN})\.? ",
        pattern=rf"\b(?:{_TITLE_PATTERN})\.? \K{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})?\b",
        well_formed=lambda span: True,
    ),
    PatternRecognizer(
        kind="name",
        trigger=r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        pattern=rf"\b({_CAPITALISED_WORD_PATTERN}) (?!\1\b){_CAPITALISED_WORD_PATTERN}\b",
        overlapped=True,
    ),
)


@dataclass(frozen=True)
class Candidate:
    """A candidate PII span with its code point offsets and surrounding context."""

    kind: str
    start: int
    end: int
    span: str
    before: str
    after: str
    well_formed: bool | None
    certain: bool


def find_candidates(texts: pa.Array) -> Iterator[list[Candidate]]:
    """Yield the candidate spans for each text. Most texts match no trigger and are never decoded."""
    trigger_masks = [
        pc.match_substring_regex(texts, recognizer.trigger).to_pylist()
        for recognizer in RECOGNIZERS
    ]
    for text_scalar, trigger_flags in zip(texts, zip(*trigger_masks)):
        text = text_scalar.as_py() if any(trigger_flags) else ""
        yield [
            Candidate(
                recognizer.kind,
                *match.span(),
                match[0],
                text[max(0, match.start() - _CONTEXT_CHARS) : match.start()],
                text[match.end() : match.end() + _CONTEXT_CHARS],
                recognizer.well_formed and recognizer.well_formed(match[0]),
                recognizer.certain,
            )
            for recognizer, is_triggered in zip(RECOGNIZERS, trigger_flags)
            if is_triggered
            for match in regex.finditer(
                recognizer.pattern, text, overlapped=recognizer.overlapped
            )
        ]


def strict_format(found: Candidate) -> int:
    return {True: 1, False: -1, None: 0}[found.well_formed]


def random_looking(found: Candidate) -> int:
    if found.kind != "secret":
        return 0
    return (
        -1
        if found.span.isalpha() and found.span.islower()
        else int(bool(_extract_digits(found.span)))
    )


def key_prefix(found: Candidate) -> int:
    return int(found.kind == "secret" and found.span.startswith(KEY_PREFIXES))


def given_name(found: Candidate) -> int:
    return int(found.kind == "name" and found.span.partition(" ")[0] in GIVEN_NAMES)


def family_name(found: Candidate) -> int:
    return int(found.kind == "name" and found.span.rpartition(" ")[2] in FAMILY_NAMES)


def impersonal_word(found: Candidate) -> int:
    return -int(
        found.kind in ("name", "secret")
        and not IMPERSONAL_WORDS.isdisjoint(_WORD_PATTERN.findall(found.span.lower()))
    )


def cue_before(found: Candidate) -> int:
    return int(bool(_CUE_BEFORE_PATTERNS[found.kind].search(found.before)))


def counter_cue(found: Candidate) -> int:
    return -int(bool(_COUNTER_CUE_PATTERN.search(found.before)))


REGEX_LABELERS = (strict_format, random_looking)
GAZETTEER_LABELERS = (key_prefix, given_name, family_name, impersonal_word)
CONTEXT_LABELERS = (cue_before, counter_cue)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)

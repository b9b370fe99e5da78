"""PII candidate extraction and the three labelers that vote on each candidate: pattern, gazetteer and context.

A vote is 1 for PII, -1 for non-PII, or 0 to abstain. Labelers can be noisy, since the accuracy of each one is
estimated from the corpus.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from cartlake.llm.spans import Span

CONTEXT_CHARACTERS = 40


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# English, German, French and Spanish gazetteers of common names and of institution, street and email terms.
GIVEN_NAMES = _word_set("""
    alejandro alice ana andreas andrew anna anne antonio barbara camille carlos carmen catherine charles christopher
    claire daniel david elena elizabeth emily emma francisco françois george hans isabel isabelle jacques james jane
    javier jean jennifer jessica john josé joseph juan julia jürgen karen klaus laura linda lisa louis lucía luis lukas
    manuel maria marie mark mary maría matthew michael michel miguel monika nathalie nicolas olivia patricia paul pedro
    peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""")
SURNAMES = _word_set("""
    anderson becker bernard brown clark davis doe dubois durand fernández fischer garcia garcía gonzález gómez harris
    hernández hoffmann jackson johnson jones laurent lee leroy lópez martin martínez meyer miller moore moreau müller
    petit pérez robinson rodriguez rodríguez schmidt schneider schulz smith sánchez taylor thompson wagner walker weber
    williams wilson
""")
INSTITUTION_WORDS = _word_set("""
    agency airport association avenue bank city college commons company corporation county court department
    foundation general group hospital hotel institute licence license limited ministry museum national new public
    republic river road school software states street the united university version
""")
STREET_WORDS = _word_set(
    "allee ave avenida avenue boulevard calle drive lane platz road rue straße street"
)
MAIL_WORDS = _word_set(
    "com de edu es fr gmail gmx hotmail mail net org outlook proton yahoo"
)
TITLES = _word_set(
    "dear doctor dr frau herr madame monsieur mr mrs ms prof señor señora"
)
# Expected IBAN length for selected countries.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
}
# Context words indicating that the following number or name is not PII.
NON_PII_CUES = _word_set(
    "build invoice isbn item licensed model order part published released serial sku version"
)

_LOCAL = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]++"
_EMAIL = re.compile(rf"{_LOCAL}++@{_LABEL}(?:\.{_LABEL})+")
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<!{_LOCAL}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CAPITALISED = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_WORD = re.compile(r"[^\W\d_]+")

BASE_ENTITY_TYPES = ("email", "ip", "card", "phone")
# RE2 pattern that matches every text containing a base span or a candidate.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]|[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ][a-zß-ÿ]"


class Candidate(NamedTuple):
    span: Span
    votes: tuple[int, int, int]
    features: list[str]


@dataclass(frozen=True)
class EntityType:
    """A high-recall ``proposal`` regex, its ``pattern`` and ``gazetteer`` labelers, and positive context ``cues``."""

    name: str
    proposal: re.Pattern
    pattern: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: frozenset[str]


def find_base_spans(text: str) -> list[Span]:
    """Return the spans identified by format alone, ordered by `BASE_ENTITY_TYPES` and then by start offset."""
    matches = {
        "email": _find_emails(text),
        "ip": (
            m
            for m in _IP.finditer(text)
            if all(_is_octet(part) for part in m[0].split("."))
        ),
        "card": (
            m
            for m in _CARD.finditer(text)
            if 13 <= len(_extract_digits(m[0])) <= 19
            and _passes_luhn(_extract_digits(m[0]))
        ),
        "phone": (
            m for m in _PHONE.finditer(text) if 9 <= len(_extract_digits(m[0])) <= 15
        ),
    }
    return [
        Span(entity, *match.span())
        for entity in BASE_ENTITY_TYPES
        for match in matches[entity]
    ]


def find_candidates(text: str, covered: bytearray) -> Iterator[Candidate]:
    """Yield candidates mostly outside the ``covered`` mask, ordered by `ENTITY_TYPES` and then by start offset."""
    for entity in ENTITY_TYPES:
        for match in entity.proposal.finditer(text):
            start, end = match.span()
            if covered[start] or covered.count(0, start, end) * 2 < end - start:
                continue
            before = _words(text[max(0, start - CONTEXT_CHARACTERS) : start])[-3:]
            after = _words(text[end : end + CONTEXT_CHARACTERS])[:1]
            context_vote = NON_PII_CUES.isdisjoint(before) - entity.cues.isdisjoint(
                before
            )
            features = [
                f"shape={_shape(match[0])}",
                *(f"before={w}" for w in before),
                *(f"after={w}" for w in after),
            ]
            votes = entity.pattern(match[0]), entity.gazetteer(match[0]), context_vote
            yield Candidate(Span(entity.name, start, end), votes, sorted(set(features)))


def _find_emails(text: str) -> Iterator[re.Match]:
    """Like ``finditer``, but in linear time: matches start only at the previous match's end or a token boundary."""
    end = 0
    while text.find("@", end) >= 0 and (
        match := _EMAIL.match(text, end) or _EMAIL_AT_BOUNDARY.search(text, end)
    ):
        yield match
        end = match.end()


def _extract_digits(string: str) -> str:
    return re.sub("[^0-9]", "", string)


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _passes_iban_check(string: str) -> bool:
    compact = string.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _words(string: str) -> list[str]:
    return _WORD.findall(string.lower())


def _shape(string: str) -> str:
    return re.sub("[0-9]", "9", _WORD.sub("a", string))[:CONTEXT_CHARACTERS]


def _make_pattern_labeler(pattern: str, otherwise: int = -1) -> Callable[[str], int]:
    strict_regex = re.compile(pattern)
    return lambda string: 1 if strict_regex.fullmatch(string) else otherwise


def _make_gazetteer_labeler(gazetteer: frozenset[str]) -> Callable[[str], int]:
    return lambda string: -1 if gazetteer.isdisjoint(_words(string)) else 1


def _vote_on_name(string: str) -> int:
    words = _words(string)
    if not INSTITUTION_WORDS.isdisjoint(words):
        return -1
    return int(not GIVEN_NAMES.isdisjoint(words[:-1]) or words[-1] in SURNAMES)


def _vote_on_iban_length(string: str) -> int:
    if string[:2] not in IBAN_LENGTHS:
        return 0
    return 1 if len(string.replace(" ", "")) == IBAN_LENGTHS[string[:2]] else -1


def _abstain(_: str) -> int:
    return 0


ENTITY_TYPES = (
    EntityType(
        "name",
        re.compile(
            rf"\b(?=[A-ZÀ-Þ])(?!(?i:{'|'.join(sorted(TITLES))}) ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}\b"
        ),
        _abstain,
        _vote_on_name,
        TITLES
        | _word_set("customer name named nom nombre patient regards signed sincerely"),
    ),
    EntityType(
        "address",
        re.compile(
            rf"\b[0-9]{{1,5}},? (?:rue |calle )?{_CAPITALISED}(?: {_CAPITALISED}){{0,3}}\b"
        ),
        _make_pattern_labeler(r"[1-9][0-9]*,? \w+( \w+)+", otherwise=0),
        _make_gazetteer_labeler(STREET_WORDS),
        _word_set(
            "address adresse deliver dirección habite live lives living resides ship vive wohnt"
        ),
    ),
    EntityType(
        "birth_date",
        re.compile(
            r"\b(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b"
        ),
        lambda string: 0 if re.search("19[0-9]{2}|20[0-2][0-9]", string) else -1,
        _abstain,
        _word_set(
            "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
        ),
    ),
    EntityType(
        "national_id",
        re.compile(r"(?<![0-9-])[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}(?![0-9-])"),
        _make_pattern_labeler(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
        _abstain,
        _word_set("security social ssn taxpayer"),
    ),
    EntityType(
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        lambda string: 1 if _passes_iban_check(string) else -1,
        _vote_on_iban_length,
        _word_set("account bank compte cuenta iban konto transfer"),
    ),
    EntityType(
        "local_phone",
        re.compile(
            r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9-])"
        ),
        _make_pattern_labeler(
            r"(\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9 /-]+", otherwise=0
        ),
        _abstain,
        _word_set(
            "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
        ),
    ),
    EntityType(
        "spelled_email",
        re.compile(rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})*"),
        _make_pattern_labeler(rf".+{_DOT}[A-Za-z]{{2,}}"),
        _make_gazetteer_labeler(MAIL_WORDS),
        _word_set("contact correo courriel email kontakt mail write"),
    ),
)

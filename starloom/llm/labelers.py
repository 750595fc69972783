"""Patterns for candidate PII spans, and the labeling functions that vote on them: 1 positive, -1 negative, 0 abstain.

Labelers read a span's ``proposer`` (its index in ``CANDIDATE_PATTERNS``), its ``value``, and the context ``before``
and ``after`` it. The regexes are possessive and only match from the start of a run, so long runs of letters or digits
are scanned in linear time without growing the stack.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Gazetteers: common names, and known prefixes and suffixes of real identifiers.
GIVEN_NAMES = """
Ahmed Alice Amanda Andrew Anthony Barbara Bob Brian Camille Carlos Carmen Charles Christopher Daniel David Diego
Elizabeth Emily Emma Fatima Francisco François George Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John
José Joseph Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Lucas Luis Maria María Marie Mary Matthew Michael
Miguel Mohammed Nancy Olivia Patricia Paul Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Steven Susan
Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
Becker Bernard Brown Chen Davis Doe Dubois Durand Fernández Fischer Garcia García González Harris Hoffmann Jackson
Johnson Jones Khan Kim Kumar Laurent Lee López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez
Rodríguez Sánchez Schmidt Schneider Singh Smith Taylor Thompson Wagner Wang Weber Williams Wilson Zhang
""".split()
NON_PERSON_WORDS = """
Agreement Avenue Bank City College Commons Company Corp Foundation Group Inc Institute License Ltd Policy Road School
Software States Street Terms University Version
""".split()
STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way".split()
TOP_LEVEL_DOMAINS = "ch co com de edu es eu fr gov info io it net nl org uk".split()
CARD_PREFIXES = "2[2-7] 3[4-8] 4 5[1-5] 6011 62 65".split()
KEY_PREFIXES = "AIza AKIA ASIA eyJ ghp_ gho_ glpat- hf_ sk- sk_live_ xox[abp]-".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()

# Context cues: words that precede a person's name, and words that precede non-PII numbers.
SALUTATIONS = "Contact Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Regards Señor Señora".split()
NON_PII_CUES = """
build checksum commit digest hash invoice isbn md5 order release serial sha sku tracking version
""".split()


def _any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_digits(value)), ""), luhn_term)
    is_luhn_valid = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_digits(value)).between(13, 19), is_luhn_valid).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


def _has_phone_length(value: Column) -> Column:
    return length(_digits(value)).between(8, 15)


class CandidatePattern(NamedTuple):
    """A regex ``pattern`` whose leftmost non-overlapping matches are candidates for one ``kind`` of PII.

    ``hint`` is a prefilter: only texts that match it are searched. ``is_certain`` identifies base spans, which are
    accepted without voting. The remaining fields configure the labelers: a validator (``is_valid``), regexes for the
    expected format (``layout``) and gazetteer matches (``listed``), and preceding context words (``cues``).
    """

    kind: str
    pattern: str
    hint: str = "[0-9]"
    is_certain: Callable[[Column], Column] | None = None
    is_valid: Callable[[Column], Column] | None = None
    layout: str | None = None
    listed: str | None = None
    cues: str = ""


_EMAIL_CUES = "contact correo courriel e-mail email mail mailto write"
_PHONE_CUES = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++"

CANDIDATE_PATTERNS = [
    CandidatePattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        is_certain=lambda _: lit(True),
        layout=r"^\w.*\.[A-Za-z]{2,}$",
        listed=rf"(?i)\.{_any_of(TOP_LEVEL_DOMAINS)}$",
        cues=_EMAIL_CUES,
    ),
    CandidatePattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_certain=_is_ip_address,
        is_valid=_is_ip_address,
        cues="address client host ip login server",
    ),
    CandidatePattern(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        is_certain=lambda value: (length(_digits(value)) >= 16)
        & _is_card_number(value),
        is_valid=_is_card_number,
        layout=r"^(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})$",
        listed=rf"^(?=[0-9]{{4}}[ -](?:[0-9][ -]?){{9,15}}$){_any_of(CARD_PREFIXES)}",
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
    ),
    CandidatePattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_certain=_has_phone_length,
        is_valid=_has_phone_length,
        layout=r"^\+[1-9][0-9]{0,2}[ .-]\(?[0-9]{1,4}\)?[ .-][0-9]{2}",
        cues=_PHONE_CUES,
    ),
    CandidatePattern(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        hint=r"[\[(](?i)at[\])]",
        layout="(?i)dot|[.]",
        listed=rf"(?i)\W{_any_of(TOP_LEVEL_DOMAINS)}$",
        cues=_EMAIL_CUES,
    ),
    CandidatePattern(
        "phone",
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        layout=r"^(?:\([0-9]{3}\) ?[0-9]{3}-|[0-9]{3}([.-])[0-9]{3}\1)[0-9]{4}$",
        cues=_PHONE_CUES,
    ),
    CandidatePattern(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="security ssn taxpayer",
    ),
    CandidatePattern(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_valid=_is_iban,
        listed=f"^{_any_of(IBAN_COUNTRIES)}",
        cues="account bank compte cuenta iban konto",
    ),
    CandidatePattern(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        listed=f"^{_any_of(KEY_PREFIXES)}",
        cues="apikey auth bearer credential key passwd password secret token",
    ),
    CandidatePattern(
        "address",
        rf"[0-9](?<![\w.][0-9])[0-9]{{0,4}}+(?: {_NAME_PATTERN}){{2,4}}+",
        listed=rf" {_any_of(STREET_WORDS)}\b",
        cues="address deliver lives living moved resides ship",
    ),
    CandidatePattern(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b{_any_of(SALUTATIONS)})(?: {_NAME_PATTERN}){{1,3}}+",
        hint="",
        listed=rf"\b{_any_of(GIVEN_NAMES)} | {_any_of(FAMILY_NAMES)}$",
        cues=" ".join(
            [*SALUTATIONS, "name", "named", "patient", "signed", "sincerely"]
        ),
    ),
]


def apply_pattern_rule(rule: Callable[[CandidatePattern], Column | None]) -> Column:
    """Evaluate ``rule`` for the pattern that matched each span. The result is null where ``rule`` returns None."""
    cases = [(index, rule(pattern)) for index, pattern in enumerate(CANDIDATE_PATTERNS)]
    return coalesce(
        *[
            when(col("proposer") == index, case)
            for index, case in cases
            if case is not None
        ]
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression, keyed by labeler name."""
    value = col("value")
    before = col("before")
    after = col("after")

    def vote(is_positive: Column, is_negative: Column) -> Column:
        return when(is_negative, -1).when(is_positive, 1).otherwise(0)

    def preceded_by(cues: Iterable[str]) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}}){_any_of(cues)}(?:[^\p{{L}}\n]++\p{{L}}++){{0,2}}[^\p{{L}}\n]*+\z"
        )

    is_valid = apply_pattern_rule(
        lambda pattern: pattern.is_valid and pattern.is_valid(value)
    )
    has_layout = apply_pattern_rule(
        lambda pattern: pattern.layout and value.rlike(pattern.layout)
    )
    in_gazetteer = apply_pattern_rule(
        lambda pattern: pattern.listed and value.rlike(pattern.listed)
    )
    is_placeholder = _digits(value).rlike(r"^(?:([0-9])\1{6,}+|0?123456789[0-9]*+)$")
    is_non_person = value.rlike(rf"^\D*\b{_any_of(NON_PERSON_WORDS)}\b")
    is_embedded = before.rlike(r"(?:[\p{L}0-9]|[0-9][.,-])\z") | after.rlike(
        r"^(?:[\p{L}0-9]|[.,-][0-9])"
    )
    return {
        "regex_validity": vote(is_valid, ~is_valid),
        "regex_layout": vote(has_layout, is_placeholder),
        "gazetteer": vote(in_gazetteer, is_non_person),
        "context_cue": vote(
            apply_pattern_rule(lambda pattern: preceded_by(pattern.cues.split())),
            preceded_by(NON_PII_CUES),
        ),
        "context_boundary": vote(lit(False), is_embedded),
    }

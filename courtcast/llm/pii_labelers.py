"""PII candidate patterns and the labeling functions that vote on each candidate.

A labeler takes a candidate struct of ``kind``, ``value``, ``before`` and ``after``, and returns
1 (PII), -1 (not PII) or 0 (abstain). Patterns use possessive quantifiers and match only from the
start of a run of their characters, so they need linear time and constant stack space.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.arrays import bind_once

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "name",
    "address",
    "ssn",
    "iban",
    "birthdate",
)
BASE_PII_KINDS = PII_KINDS[:4]


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common English, German, French and Spanish names and words, and number prefixes.
_GIVEN_NAMES = _any_of("""
    alice andrea andreas andrew anna anne antonio barbara bob carlos carmen catherine charles
    christopher claire daniel david elena elizabeth emily emma francisco françois george hans
    isabel isabelle jacques james jane javier jean jennifer jessica john josé joseph juan julia
    jürgen karen karl klaus laura linda lisa lucía luis manuel margaret maria maría marie mark
    mary matthew michael michel miguel monika nancy nathalie nicolas olivia pablo patricia paul
    pedro peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas
    ursula william wolfgang
""")
_SURNAMES = _any_of("""
    anderson becker bernard brown davis díaz doe dubois dupont durand fernández fischer garcia
    garcía gómez gonzález harris hernández hoffmann jackson johnson jones laurent lee lefebvre
    leroy lópez martin martínez meyer miller moore moreau müller pérez petit rodríguez ruiz
    sánchez schmidt schneider schulz smith taylor thompson wagner weber white williams wilson
""")
_STREET_TYPES = _any_of("""
    street st road rd avenue ave boulevard blvd lane drive court place square terrace way
""")
_ORGANIZATION_WORDS = _any_of("""
    academy agency association bank city college commons company corporation council county
    department foundation gmbh group hospital inc institute kingdom licence license ltd ministry
    museum office press public republic river school society software states university version
""")
_EMAIL_TLDS = _any_of("com org net edu gov io info uk de fr es it nl ch at be ca au")
_CARD_ISSUERS = _any_of("4 5[1-5] 2[2-7] 3[47] 35 6011 65")
_CALLING_CODES = _any_of("1 7 2[07] 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58]")
_IBAN_COUNTRIES = _any_of("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE")

# Context keywords that indicate each PII kind, and keywords that indicate a false positive.
_TITLES = (
    "mr mrs ms miss dr prof dear herr frau mme monsieur madame sr sra señor señora"
)
_CUES = {
    "email": _any_of("e-?mail mail mailto contact write courriel correo"),
    "ip": _any_of("ip ipv4 ipv6 host client login address"),
    "card": _any_of(
        "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
    ),
    "phone": _any_of(
        "phone tel telephone mobile cell call fax telefon téléphone teléfono"
    ),
    "name": _any_of(
        f"{_TITLES} name signed regards sincerely contact patient nom nombre"
    ),
    "address": _any_of("address lives living resides ship deliver adresse dirección"),
    "ssn": _any_of(r"ssn social\ssecurity taxpayer"),
    "iban": _any_of("iban account konto compte cuenta"),
    "birthdate": _any_of("born birth birthday dob geboren naissance nacimiento"),
}
_NEGATIVE_CUES = _any_of("""
    version release build isbn ean sku serial order invoice tracking ticket section chapter
    published updated netmask
""")
_PERSON_VERBS = _any_of(r"said says wrote told lives was\sborn aged sagte schrieb dijo")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: bind_once(
        F.length(_extract_digits(value)), lambda n: n.between(min_digits, max_digits)
    )


def _always_true(_: Column) -> Column:
    return F.lit(True)


def _always_false(_: Column) -> Column:
    return F.lit(False)


def _is_ip(value: Column) -> Column:
    return value.rlike(r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|\z)){4}\z")


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), to_luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(_digit_count_between(13, 19)(value), passes_luhn).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: with letters mapped to 10-35, the number mod 97 must equal 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), r"\A(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


class Finder(NamedTuple):
    """A candidate extraction rule. ``clue`` names the prefilter a text must match to be searched.

    Matches that satisfy ``is_base`` are PII regardless of the labelers' votes. Matches that fail
    ``is_plausible`` are dropped before labeling.
    """

    kind: str
    pattern: str
    clue: str
    is_base: Callable[[Column], Column] = _always_false
    is_plausible: Callable[[Column], Column] = _always_true


PREFILTER_PATTERNS = {
    "at": "@",
    "digit": "[0-9]",
    "numbers": r"[0-9]\.?[ -][0-9]",
    "spelt_at": r"[\[(]at[\])]",
    "capitals": r"\p{Ll} \p{Lu}",
}

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_EMAIL_LOCAL_PART = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_LEADING_WORDS = _any_of(f"{_TITLES} the contact call ask hello hi thanks")
_CARD = r"(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b"
CANDIDATE_FINDERS = (
    Finder(
        "email", rf"{_EMAIL_LOCAL_PART}@{_LABEL}(?:\.{_LABEL})++", "at", _always_true
    ),
    Finder("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "digit", _is_ip),
    Finder(
        "card", "[0-9](?:[ -]?[0-9])++", "digit", _is_card, _digit_count_between(13, 19)
    ),
    Finder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digit",
        _digit_count_between(9, 15),
        _digit_count_between(7, 17),
    ),
    # The two patterns above greedily consume adjacent numbers, such as a card's expiry date.
    Finder(
        "card",
        rf"(?=[2-6])\b(?={_CARD_ISSUERS})(?:(?<=\d[ -]){_CARD}|{_CARD}(?=[ -]\d))",
        "numbers",
        is_plausible=_is_card,
    ),
    Finder("phone", r"\+\d(?:[ ().-]{0,2}\d){8,14}(?=\.? \d)", "numbers"),
    Finder(
        "email",
        rf"{_EMAIL_LOCAL_PART} ?[\[(]at[\])] ?{_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_LABEL})++",
        "spelt_at",
    ),
    Finder(
        "ip", r"(?<![\w:])(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}(?![\w:])", "digit"
    ),
    Finder(
        "phone",
        r"(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
        "digit",
    ),
    Finder("ssn", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", "digit"),
    Finder(
        "iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b", "digit"
    ),
    Finder("birthdate", r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b", "digit"),
    Finder("address", rf"(?<![\w.-])\d{{1,5}}(?: {_CAPITALISED}){{2,4}}", "digit"),
    Finder(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{_LEADING_WORDS}) ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
        "capitals",
    ),
)


def _vote(supports: Column | None = None, objects: Column | None = None) -> Column:
    is_negative, is_positive = (
        F.lit(False) if cond is None else cond for cond in (objects, supports)
    )
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Match ``field`` against the pattern for the span's kind; return null if there is none."""
    matches_by_kind = [
        F.when(span["kind"] == k, span[field].rlike(p)) for k, p in patterns.items()
    ]
    return F.coalesce(*matches_by_kind)


def _preceding_words_pattern(words: str, max_words_between: int) -> str:
    return rf"(?iU)\b{words}(?:\W++\w++){{0,{max_words_between}}}\W*+\z"


def validity(span: Column) -> Column:
    """Regex: vote for or against based on the range and checksum rules of the span's kind."""
    value = span["value"]
    is_valid = (
        F.when((span["kind"] == "ip") & value.contains("."), _is_ip(value))
        .when(span["kind"] == "card", _is_card(value))
        .when(span["kind"] == "phone", _digit_count_between(9, 15)(value))
        .when(span["kind"] == "iban", _is_iban(value))
        .when(span["kind"] == "ssn", ~value.rlike(r"\A(?:000|666|9)|-00-|-0000"))
    )
    return _vote(is_valid, ~is_valid)


def layout(span: Column) -> Column:
    """Regex: vote for values that follow a common format for their kind."""
    patterns = {
        "email": r"\A\p{L}++[._]\p{L}|[\[(]at[\])]",
        "ip": r"\A(?:[1-9]\d{0,2}(?:\.\d{1,3}){3}|[23]\p{XDigit}{3}:.*)\z",
        "card": r"\A\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})\z",
        "phone": r"\(\d{2,4}\)|\d{3}-\d{4}\z",
    }
    return _vote(_matches_kind_pattern(span, "value", patterns))


def placeholder(span: Column) -> Column:
    """Regex: vote against values whose digits are all identical or sequential."""
    return _vote(
        objects=_extract_digits(span["value"]).rlike(r"\A(?:(\d)\1{6,}+\z|0?123456789)")
    )


def known_start(span: Column) -> Column:
    """Gazetteer: vote for values starting with a given name, card issuer, calling code or country.

    Cards with an unknown issuer get a negative vote.
    """
    patterns = {
        "email": rf"(?iu)\A{_GIVEN_NAMES}",
        "name": rf"(?iu)\A{_GIVEN_NAMES} ",
        "card": rf"\A{_CARD_ISSUERS}",
        "phone": rf"\A\+{_CALLING_CODES}",
        "iban": rf"\A{_IBAN_COUNTRIES}",
    }
    return bind_once(
        _matches_kind_pattern(span, "value", patterns),
        lambda is_known: _vote(is_known, ~is_known & (span["kind"] == "card")),
    )


def known_end(span: Column) -> Column:
    """Gazetteer: vote for values ending with a surname, street type or common email TLD."""
    patterns = {
        "email": rf"(?i)\W{_EMAIL_TLDS}\z",
        "name": rf"(?iu) {_SURNAMES}\z",
        "address": rf"(?i) {_STREET_TYPES}\z",
    }
    return _vote(_matches_kind_pattern(span, "value", patterns))


def institution(span: Column) -> Column:
    """Gazetteer: vote against names and addresses that refer to an organisation, place or work."""
    patterns = dict.fromkeys(["name", "address"], rf"(?iU)\b{_ORGANIZATION_WORDS}\b")
    return _vote(objects=_matches_kind_pattern(span, "value", patterns))


def cue_before(span: Column) -> Column:
    """Context: vote for spans with a keyword for their kind in the three preceding words."""
    patterns = {
        kind: _preceding_words_pattern(words, 2) for kind, words in _CUES.items()
    }
    return _vote(_matches_kind_pattern(span, "before", patterns))


def counter_cue(span: Column) -> Column:
    """Context: vote against spans with a keyword such as "version" in the two preceding words."""
    return _vote(
        objects=span["before"].rlike(_preceding_words_pattern(_NEGATIVE_CUES, 1))
    )


def cue_after(span: Column) -> Column:
    """Context: vote for spans followed by a verb like "said", more address text or an extension."""
    patterns = {
        "name": rf"(?iU)\A,? {_PERSON_VERBS}\b",
        "address": r"\A, \p{Lu}",
        "phone": r"(?i)\A,? ?(?:ext|x)\.? ?\d",
    }
    return _vote(_matches_kind_pattern(span, "after", patterns))


LABELERS = (
    validity,
    layout,
    placeholder,
    known_start,
    known_end,
    institution,
    cue_before,
    counter_cue,
    cue_after,
)

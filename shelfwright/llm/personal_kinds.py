"""PII type definitions: candidate patterns and the signals used by each labeling function.

All patterns are Java regular expressions. Candidate patterns match only at the start of a run and never
backtrack into a group, so they run in linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alejandro Alice Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claudia Daniel David Elizabeth Emma "
    "Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer John José Joseph Juan Julia Jürgen Klaus "
    "Laura Linda Lucía Manuel Maria María Marie Mary Michael Michel Monika Nathalie Nicolas Olivia Patricia Paul Peter "
    "Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
# Words that precede a person's name, and words that indicate a capitalised phrase is not a person's name.
SALUTATIONS = "Contact Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
INSTITUTIONS = "Airport Avenue Company Foundation Hospital Inc Institute License Ltd Museum Road School Street University"
# Context words indicating that the following number or code is not a personal identifier.
IMPERSONAL_CUES = "build checksum commit digest hash invoice isbn model order release serial sku tracking version"
# Common top-level domains of email addresses.
MAIL_DOMAINS = "com de edu es fr gov io net org uk"


def alternation_pattern(words: str) -> str:
    """Build a regex that matches any of the space-separated words."""
    return f"(?:{'|'.join(words.split())})"


class PiiKind(NamedTuple):
    """Detection rules for one type of PII.

    pattern: extracts leftmost, non-overlapping candidates. hint: a cheaper prefilter with no false negatives.
    rule: deterministic validator for a base kind. These candidates are the label model's labelled examples.
    shape, misshape: patterns for the regex labeler's positive and negative votes.
    listed, unlisted: patterns for the gazetteer labeler's positive and negative votes.
    cues: words just before a candidate that trigger a positive vote from the context labeler.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    rule: Callable[[Column], Column] | None = None
    shape: str | None = None
    misshape: str | None = None
    listed: str | None = None
    unlisted: str | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:25[0-5]|2[0-4]\d|1?\d?\d?)$"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return length(_extract_digits(value)).between(13, 19) & passes_luhn


_DIGIT = "[0-9]"
_REPEATED_DIGIT = r"^\D*+(\d)(?:\1|\D)*+$"

BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues="contact correo courriel e-mail email kontakt mail",
        rule=lambda value: lit(True),
        shape=r"\.[A-Za-z]{2,24}$",
        listed=rf"(?i)\.{alternation_pattern(MAIL_DOMAINS)}$",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=_DIGIT,
        cues="address adresse client host ip server",
        rule=_is_ip,
        shape=r"^\d{1,3}(?:\.\d{1,3}){3}$",
        misshape=r"\d{4}",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=_DIGIT,
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        rule=_is_card,
        shape=r"^\d{4}(?:[ -]\d{4}){3}$",
        misshape=r"^.{0,12}$",
        # Issuer prefixes of the major card networks.
        listed=r"^(?=.{15,19}$)(?:4|5[1-5]|3[47]|6011)",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=_DIGIT,
        cues="call fax mobile phone tel telefon teléfono téléphone",
        rule=lambda value: length(_extract_digits(value)).between(9, 15),
        shape=r"^\+\d{1,3}[ .-]\(?\d{1,4}\)?(?:[ .-]\d{2,8}){1,4}$",
        misshape=r"^.{0,8}$",
        # Country calling codes for North America, France, Spain, the UK and Germany.
        listed=r"^\+(?:1|33|34|44|49)",
    ),
)

LEARNED_KINDS = (
    PiiKind(
        "mailbox",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        hint=r"at[\])]",
        cues="contact correo courriel e-mail email kontakt mail",
        shape=r"[\[(]dot[\])]",
        listed=rf"(?i)\b{alternation_pattern(MAIL_DOMAINS)}$",
    ),
    PiiKind(
        "telephone",
        r"(?=[(0-9])(?<![\w+.-])\(?\d{2,5}\)?(?:[ ./-]\d{2,8}){1,4}+(?!\w)",
        hint=_DIGIT,
        cues="call fax mobile phone tel telefon teléfono téléphone",
        shape=r"^(?:\(\d{3}\) |\d{3}-)\d{3}-\d{4}$",
        misshape=rf"^.{{0,6}}$|^\d{{4}}-\d\d-\d\d$|{_REPEATED_DIGIT}",
    ),
    PiiKind(
        "identity",
        r"\d(?<![\w-]\d)(?:\d\d-\d\d-\d{4}|\d{7}[A-Z]|\d{8})(?![\w-])",
        hint=_DIGIT,
        cues="ausweis dni passeport passport pasaporte reisepass security ssn",
        shape=r"^\d{3}-\d\d-\d{4}$",
        misshape=rf"^(?:000|666)-|{_REPEATED_DIGIT}",
    ),
    PiiKind(
        "account",
        r"(?=[A-Z0-9])(?<!\w)(?:[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?|\d{10,20})(?!\w)",
        hint=_DIGIT,
        cues="account compte cuenta iban konto",
        misshape=_REPEATED_DIGIT,
        # IBAN country codes.
        listed=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL)\d\d.{12}",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
        hint=_DIGIT,
        cues="api_key apikey bearer contraseña key passe password passwort secret token",
        # Provider-specific access key prefixes.
        listed=r"^(?:AKIA|AIza|ghp_|glpat-|sk[-_]|xox[bp]-)",
    ),
    PiiKind(
        "address",
        r"\d(?<!\w\d)\d{0,4}+(?: \p{Lu}\p{L}++){2,4}+",
        hint=_DIGIT,
        cues="address adresse dirección lives living",
        listed=r" (?:Ave|Avenue|Boulevard|Drive|Lane|Road|Street)\b",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\d])(?!{alternation_pattern(SALUTATIONS)} )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)++",
        hint=r" \p{Lu}",
        cues=f"{SALUTATIONS} name nom nombre",
        misshape=r"^(\p{L}++) \1(?!\p{L})",
        listed=rf"(?<!\p{{L}}){alternation_pattern(GIVEN_NAMES)} ",
        unlisted=rf" {alternation_pattern(INSTITUTIONS)}(?!\p{{L}})",
    ),
)

KINDS = BASE_KINDS + LEARNED_KINDS

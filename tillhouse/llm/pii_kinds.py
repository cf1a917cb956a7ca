"""PII type definitions: candidate span patterns, and labeler rules for each span and its preceding context.

Repeated groups are possessive, and patterns match only at the start of a run of their leading characters. Otherwise
Java's regex engine would overflow the stack on a long number and take quadratic time on a long word.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from tillhouse.llm.expressions import total

NEVER_MATCH = "(?!)"
DIGIT = "[0-9]"

# Gazetteers, each a space-separated list of regular expressions.
EMAIL_TLDS = (
    "com org net edu gov info io eu uk de fr es it nl ch at ca au in br jp cn ru"
)
CARD_ISSUERS = "4 5[1-5] 2[2-7] 3[04-8] 6011 62 65"
CALLING_CODES = "1 7 20 27 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58]"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
KEY_PREFIXES = "AKIA ASIA AIza gh[opsu]_ glpat- [ps]k_live_ sk- xox[abp]-"
STREET_SUFFIXES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place Square Way"
)
GIVEN_NAMES = (
    "Ahmed Alice Andreas Anna Antonio Camille Carlos Carmen Daniel David Elizabeth Emily Emma François Hans Isabel "
    "James Jane Javier Jean Jennifer John José Juan Julia Klaus Laura Linda Lucía Lukas Manuel Maria María Marie Mary "
    "Michael Mohammed Monika Nathalie Patricia Paul Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan "
    "Thomas William"
)
# Context keywords that typically precede each PII type.
EMAIL_CUES = "e-?mail mailto contact write correo courriel kontakt"
CARD_CUES = "card visa mastercard amex tarjeta carte kreditkarte"
PHONE_CUES = "(?:tele)?phone tel call mobile fax teléfono téléphone telefon"
# Context keywords indicating that the following number or code is not PII.
COUNTER_CUES = "version build release isbn serial order invoice section commit checksum sha1 sha256 md5 sku"


def any_of(patterns: str) -> str:
    """Build a regex that matches any of the space-separated patterns."""
    return f"(?:{'|'.join(patterns.split())})"


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one PII type.

    Candidates are matches of `pattern` whose digit count is within the `digits` range. `hint` is a cheap prefilter
    regex that matches every text containing a match. Candidates of a `base` type that pass `check` are always
    reported. The remaining fields drive the labeler votes: the `usual` format, `known` and `harmless` values, and
    `cues` in the preceding words.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    base: bool = False
    digits: tuple[int, int] | None = None
    check: Callable[[Column], Column] | None = None
    usual: str = NEVER_MATCH
    known: str = NEVER_MATCH
    harmless: str = NEVER_MATCH


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from `value`."""
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def to_luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        total(transform(split(reverse(extract_digits(value)), ""), to_luhn_term)) % 10
        == 0
    )


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _passes_modulo_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues=EMAIL_CUES,
        base=True,
        usual=r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
        known=rf"(?i)\.{any_of(EMAIL_TLDS)}$",
        harmless=r"(?i)^no-?reply@|\.(?:png|jpg|svg)$",
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=DIGIT,
        cues="ip address host client login",
        base=True,
        check=_has_valid_octets,
        harmless=r"^(?:0|127|255)\.",
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=DIGIT,
        cues=CARD_CUES,
        base=True,
        digits=(13, 19),
        check=_passes_luhn,
        usual=r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        known=rf"^(?=(?:[0-9][ -]?){{15,16}}$){any_of(CARD_ISSUERS)}",
        harmless=r"^([0-9])(?:[ -]?\1)+$",
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=DIGIT,
        cues=PHONE_CUES,
        base=True,
        digits=(9, 15),
        usual=r"^\+[0-9]{1,3}[ .-]",
        known=rf"^\+{any_of(CALLING_CODES)}",
    ),
    PiiType(
        "address",
        r"(?<![\w.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        hint=DIGIT,
        cues="address lives? resides? dirección adresse",
        known=rf" {any_of(STREET_SUFFIXES)}$",
    ),
    # The base "card" pattern merges a card number with any adjacent number into one match, which is then rejected.
    PiiType(
        "cardnumber",
        r"(?<![\w.-])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?!\w)",
        hint=DIGIT,
        cues=CARD_CUES,
        check=_passes_luhn,
        known=f"^{any_of(CARD_ISSUERS)}",
        harmless="^[0189]",
    ),
    PiiType(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        hint=DIGIT,
        cues="iban account cuenta compte konto",
        check=_passes_modulo_97,
        known=f"^{any_of(IBAN_COUNTRIES)}",
    ),
    PiiType(
        "mailbox",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        hint=r"[\[(]at",
        cues=EMAIL_CUES,
        known=rf"(?i)\W{any_of(EMAIL_TLDS)}$",
    ),
    PiiType(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! ?\p{Lu}\p{Ll})",
        hint=r"\p{Lu}\p{Ll}++ \p{Lu}",
        cues="mr mrs ms dr prof dear name herr frau monsieur madame señor señora",
        known=f"^{any_of(GIVEN_NAMES)} ",
        harmless=rf"^(\S+) \1$| {any_of(STREET_SUFFIXES)}$",
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?:(?=.[a-z_-]*+[A-Z0-9])[\w-]{16,}+|(?<=(?i:password|passwd|secret)=)[^\s\"',;]{4,}+)",
        hint=r"[0-9=]|[A-Z]{4}",
        cues="password passwd secret token key bearer",
        known=f"^{any_of(KEY_PREFIXES)}(?:[A-Z0-9]{{16}}$|.*[a-z])",
        harmless=r"(?i)example|changeme|xxxx",
    ),
    PiiType(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=DIGIT,
        cues="ssn social",
        usual="^[0-8]",
        harmless="^(?:000|666|9)|-00-|-0000$",
    ),
    PiiType(
        "telephone",
        r"(?<![\w.+-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})(?![\w-])",
        hint=DIGIT,
        cues=PHONE_CUES,
        usual=r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[0-9]{3}-[0-9]{4}$",
    ),
)

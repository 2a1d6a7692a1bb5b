"""PII type definitions: candidate patterns, validators and labeling function patterns.

Patterns use possessive quantifiers and match only at the start of a run of their leading
characters. This keeps matching time linear and regex stack depth constant for any text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilworks.llm.corpus import let

# Common given and family names in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Claire|Daniel|David|"
    "Elena|Elizabeth|Emily|Emma|François|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|"
    "Joseph|Juan|Julia|Jürgen|Klaus|Laura|Linda|Louis|Lucía|Luis|Manuel|Maria|María|Marie|Mary|"
    "Michael|Michel|Monika|Nathalie|Patricia|Paul|Peter|Philippe|Pierre|Richard|Robert|Sabine|"
    "Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
FAMILY_NAMES = (
    "Anderson|Becker|Bernard|Brown|Davis|Dubois|Durand|Fernández|Fischer|Garcia|García|González|"
    "Hoffmann|Johnson|Jones|Laurent|Lefebvre|Leroy|López|Martin|Martínez|Meyer|Miller|Moreau|"
    "Müller|Pérez|Rodríguez|Sánchez|Schmidt|Schneider|Smith|Taylor|Wagner|Weber|Williams|Wilson"
)
# Titles and phrases that precede a person's name.
NAME_CUES = (
    r"Mrs?\.?|Ms\.?|Dr\.?|Prof\.?|Herr|Frau|Mme|Monsieur|Madame|Señora?|Sra?\.|name is"
)
STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court|Place|Way"
# Issuer prefixes of the major payment card networks.
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|65"

_CARD_START = f"(?=.{{13}})(?:{CARD_ISSUERS})"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"


@dataclass(frozen=True)
class PiiType:
    """A PII type. ``pattern`` finds candidates; those passing ``certain`` are always accepted.

    The remaining patterns configure the labeling functions. ``shape`` must match the whole span.
    The ``starts`` and ``impersonal`` gazetteers match its prefix, and ``ends`` matches its suffix.
    ``cues`` is matched case-insensitively against the words just before the span.
    """

    name: str
    pattern: str
    certain: Callable[[Column], Column] | None = None
    needs_digit: bool = True
    needs_text: tuple[str, ...] = ()
    shape: str | None = None
    starts: str | None = None
    ends: str | None = None
    impersonal: str | None = None
    cues: str | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: octet.rlike("^0*+(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$")
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        checksum = F.aggregate(
            terms, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


_EMAIL_CUES = "e-?mail|mail|contact|courriel|correo"
_PHONE_CUES = "phone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono"
_CARD_CUES = "card|visa|mastercard|amex|account|carte|compte|karte|konto|tarjeta|cuenta"

BASE_PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=lambda value: F.lit(True),
        needs_digit=False,
        needs_text=("@",),
        ends=r"\.(?:com|org|net|edu|gov|de|fr|es|uk)",
        impersonal="(?:info|support|sales|admin|no-?reply)@",
        cues=_EMAIL_CUES,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        certain=_is_ipv4_address,
        impersonal=r"0\.|127\.|255\.",
        cues="ip|address|host|client|from",
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        certain=_is_card_number,
        starts=_CARD_START,
        cues=_CARD_CUES,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        certain=lambda value: F.length(_extract_digits(value)).between(9, 15),
        starts=r"\+(?:1|3[34]|4[134]|49|52)\b",
        cues=_PHONE_CUES,
    ),
)

EXTENDED_PII_TYPES = (
    PiiType(
        "account",
        r"(?<![0-9])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{8,19})(?![0-9])",
        shape="[0-9]{4}(?:[ -]?[0-9]{4}){3}",
        starts=_CARD_START,
        cues=_CARD_CUES,
    ),
    PiiType(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        starts="AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PT",
        cues=f"iban|{_CARD_CUES}",
    ),
    PiiType(
        "localphone",
        r"(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        shape=r"\(.*|[0-9.-]+",
        impersonal=r"\(?8(?:00|33|44|55|66|77|88)",
        cues=_PHONE_CUES,
    ),
    PiiType(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        shape="(?!000|666|9)...-(?!00)..-(?!0000)....",
        cues="ssn|social security",
    ),
    PiiType(
        "birthdate",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        cues="born|birth|birthday|dob|née?|geboren|nacid[oa]|nacimiento",
    ),
    PiiType(
        "address",
        rf"[0-9](?<![0-9].)[0-9]{{0,4}}(?: {_CAPITALISED_WORD}){{1,3}} (?:{STREET_TYPES})\b",
        ends=STREET_TYPES,
        cues="address|lives|living|resides|ship to",
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        starts="AKIA|gh[pos]_|sk[-_]|xox[abp]-",
        cues="token|key|apikey|secret|password|passwd|bearer",
    ),
    PiiType(
        "spelledemail",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs_digit=False,
        needs_text=("[at]", "(at)"),
        ends=r"\b(?:com|org|net|edu|gov|de|fr|es|uk)",
        cues=_EMAIL_CUES,
    ),
    PiiType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++ {_CAPITALISED_WORD}(?! {_CAPITALISED_WORD})",
        needs_digit=False,
        starts=f"(?:{GIVEN_NAMES}|{NAME_CUES}) ",
        ends=f" (?:{FAMILY_NAMES})",
        impersonal=rf"\S+ (?:{STREET_TYPES}|Inc|Ltd|Company|University|Foundation|License)$",
        cues=NAME_CUES,
    ),
)

PII_TYPES = BASE_PII_TYPES + EXTENDED_PII_TYPES

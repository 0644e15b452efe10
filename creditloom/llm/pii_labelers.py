"""PII type definitions: candidate patterns and the voting rules of three labelers.

The *regex* labeler validates a candidate's format or checksum, the *gazetteer* labeler looks its
parts up in lists, and the *context* labeler checks the preceding words. A vote is 1 (PII), -1 (not
PII) or 0 (abstain). Patterns use possessive quantifiers and match only from the start of a run.
They find the same matches as their plain forms, in linear time and without recursion, on runs of
any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELERS = ("regex", "gazetteer", "context")
CONTEXT_CHARS = 40

# Word lists, written as regex alternations.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andreas|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Claire|Daniel|"
    "David|Elizabeth|Emily|Emma|Fatima|François|Hans|Isabel|James|Javier|Jane|Jean|Jennifer|John|"
    "José|Juan|Julia|Jürgen|Karen|Klaus|Laura|Linda|Lucía|Luis|Maria|María|Marie|Mary|Michael|"
    "Mohammed|Nicolas|Olivia|Patricia|Paul|Peter|Petra|Pierre|Priya|Richard|Robert|Sabine|Sarah|"
    "Sophie|Stefan|Susan|Thomas|Ursula|William"
)
SURNAMES = (
    "Anderson|Becker|Bernard|Brown|Davis|Dubois|Durand|Fernández|Fischer|García|González|Johnson|"
    "Jones|Khan|Kumar|López|Martin|Martínez|Meyer|Miller|Moreau|Müller|Nguyen|Patel|Pérez|"
    "Rodríguez|Sánchez|Schmidt|Schneider|Singh|Smith|Taylor|Wagner|Wang|Weber|Williams|Wilson|"
    "Zhang"
)
TITLES = (
    "Contact|Dear|Dr|Frau|Herr|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sra"
)
PLACE_AND_ORG_TERMS = (
    "Avenue|Bank|City|College|Commons|Company|Corporation|Foundation|Inc|Institute|Kingdom|License|"
    "Ltd|New|North|Public|River|Road|Saint|San|South|States|Street|The|United|University"
)
STREET_TYPES = (
    "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|Square|Street|Terrace|Way"
)
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|mail|orange|outlook|proton|web|yahoo"
ROLE_MAILBOXES = (
    "admin|contact|info|no-reply|noreply|postmaster|sales|support|webmaster"
)
KEY_PREFIXES = "AIza|AKIA|ghp_|github_pat_|glpat-|sk-|sk_live_|xoxb-|xoxp-"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
CARD_ISSUERS = "34|37|4|5[1-5]|6011|65"
CALLING_CODES = "1|33|34|39|44|49|52|55|61|81|86|91"
TOLL_FREE_CODES = "800|833|844|855|866|877|888"
PHONE_CUES = "call|cell|fax|mobile|phone|reach|tel|telefon|telephone|teléfono|téléphone"
SERIAL_CUES = "invoice|isbn|item|model|order|part|serial|sku|tracking"

_DIGIT = "[0-9]"
_AT_MOST_TWO_WORDS = r"(\P{L}++\p{L}++){0,2}\P{L}*+\z"


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Only texts that match `hint` are searched for `pattern`. `check` returns true or false when the
    candidate's format is informative, and null otherwise. The gazetteer votes for `listed` and
    against `excluded` candidates, and the context labeler for `cues` and against `counter_cues`. A
    candidate of a `base` type is PII if and only if it passes the check, regardless of other votes.
    """

    name: str
    pattern: str
    hint: str
    check: Callable[[Column], Column]
    listed: str | None
    excluded: str | None
    cues: str
    counter_cues: str
    base: bool = False

    def votes(self, span: Column, left_context: Column) -> list[Column]:
        """Return the votes of `LABELERS` on a candidate, given the preceding text."""

        def matches(pattern: str | None) -> Column:
            return span.rlike(pattern).cast("int") if pattern else F.lit(0)

        def is_preceded_by(words: str) -> Column:
            return left_context.rlike(
                rf"(?iu)(?<!\p{{L}})({words}){_AT_MOST_TWO_WORDS}"
            ).cast("int")

        return [
            F.coalesce(2 * self.check(span).cast("int") - 1, F.lit(0)),
            matches(self.listed) - matches(self.excluded),
            is_preceded_by(self.cues) - is_preceded_by(self.counter_cues),
        ]


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_ip(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(span: Column) -> Column:
    """Check that the span has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(span)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(span)).between(13, 19), passes_luhn
    ).otherwise(False)


def _is_iban(span: Column) -> Column:
    """Validate per ISO 13616: move the first four characters to the end and expect 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.translate(span, " ", ""), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_regex_check(likely: str, unlikely: str) -> Callable[[Column], Column]:
    return lambda span: F.when(span.rlike(unlikely), False).when(
        span.rlike(likely), True
    )


PII_TYPES = (
    PiiType(
        name="email",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))"
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        hint="@",
        check=lambda span: F.lit(True),
        listed=rf"(?i)@({MAIL_PROVIDERS})[0-9]*\.",
        excluded=f"(?i)^({ROLE_MAILBOXES})@",
        cues="contact|correo|courriel|email|mail|write",
        counter_cues="git|scp|ssh",
        base=True,
    ),
    PiiType(
        name="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint=_DIGIT,
        check=_is_ip,
        listed=None,
        excluded=r"^(0|10|127|169\.254|172\.(1[6-9]|2[0-9]|3[01])|192\.168|255)\.",
        cues="address|client|host|ip|login",
        counter_cues="build|release|section|version",
        base=True,
    ),
    PiiType(
        name="card",
        pattern="[0-9](?:[ -]?[0-9])++",
        hint=_DIGIT,
        check=_is_card,
        listed=f"^({CARD_ISSUERS})[0-9 -]{{12}}",
        excluded="^0",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        counter_cues=SERIAL_CUES,
        base=True,
    ),
    PiiType(
        name="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        hint=_DIGIT,
        check=lambda span: F.length(_extract_digits(span)).between(9, 15),
        listed=rf"^\+({CALLING_CODES})",
        excluded=rf"^\+1[ (.-]*({TOLL_FREE_CODES})",
        cues=PHONE_CUES,
        counter_cues=SERIAL_CUES,
        base=True,
    ),
    PiiType(
        name="local_phone",
        pattern=(
            r"(?=[(0-9])(?<![\w+.-])"
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        hint=_DIGIT,
        check=_make_regex_check(
            likely=r"^(\([2-9]..\)|[2-9]..-...-)", unlikely=r"^\(?[01]"
        ),
        listed=None,
        excluded=rf"^\(?({TOLL_FREE_CODES})",
        cues=PHONE_CUES,
        counter_cues=SERIAL_CUES,
    ),
    PiiType(
        name="national_id",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=_DIGIT,
        check=lambda span: ~span.rlike("^(000|666|9)|-00-|-0000"),
        listed=None,
        excluded="078-05-1120|123-45-6789|219-09-9999",
        cues="social security|ssn|tax id|taxpayer",
        counter_cues=SERIAL_CUES,
    ),
    PiiType(
        name="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        hint=_DIGIT,
        check=_is_iban,
        listed=f"^({IBAN_COUNTRIES})",
        excluded=None,
        cues="account|compte|cuenta|iban|konto|transfer",
        counter_cues=SERIAL_CUES,
    ),
    PiiType(
        name="secret",
        pattern=r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])[\w-]++",
        hint=_DIGIT,
        check=_make_regex_check(
            likely="([0-9][A-Za-z].*?){3}", unlikely="^[0-9_-]++$|([_-][a-z]{3,}+){3}"
        ),
        listed=f"^({KEY_PREFIXES})",
        excluded="(?i)example|placeholder|xxxx",
        cues="apikey|authorization|bearer|credential|key|passwd|password|secret|token",
        counter_cues="checksum|commit|digest|hash|md5|revision|sha|uuid",
    ),
    PiiType(
        name="address",
        pattern=r"[0-9](?<![\w.-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        hint=_DIGIT,
        check=_make_regex_check(
            likely="^[0-9]+ (East|North|South|West) ", unlikely="^(0|19.. |20.. )"
        ),
        listed=rf" ({STREET_TYPES})\b",
        excluded=None,
        cues="address|adresse|deliver|dirección|live|lives|resides|ship",
        counter_cues="chapter|figure|page|table|top",
    ),
    PiiType(
        name="name",
        pattern=(
            rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{TITLES})"
            r"(?: \p{Lu}\.)?(?: (?:Mac|Mc|O')?\p{Lu}\p{Ll}++){1,2}"
        ),
        hint="^",
        check=_make_regex_check(
            likely=r" (Mac|Mc|O')\p{Lu}", unlikely=r"^(\p{L}++) \1"
        ),
        listed=f"(^| )({GIVEN_NAMES}) | ({SURNAMES})( |$)",
        excluded=f"(^| )({PLACE_AND_ORG_TERMS})( |$)",
        cues=f"{TITLES}|name|named|regards|signed|sincerely",
        counter_cues="licensed|near|version",
    ),
)

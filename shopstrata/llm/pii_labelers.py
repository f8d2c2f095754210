"""The kinds of personal data: what makes a span a candidate, and how each labeler votes on it.

A vote is 1 (personal), -1 (not personal) or 0 (no opinion). It is a SQL expression over ``value``,
the candidate's text, and ``before``, the few characters that lead up to it, in lower case. Patterns
use possessive quantifiers and start only at the beginning of a run, so matching takes linear time
and no stack, however long the run.
"""

from dataclasses import dataclass

from shopstrata.functions.sql import literal

LABELERS = ("regex", "checksum", "gazetteer", "context")

# Gazetteers, written as regex alternations.
MAIL_PROVIDERS = (
    "aol|gmail|gmx|hotmail|icloud|orange|outlook|proton|protonmail|yahoo|yandex"
)
ROLE_MAILBOXES = "admin|contact|info|no-?reply|postmaster|sales|support|webmaster"
PRIVATE_NETWORKS = r"0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255"
CARD_ISSUERS = "3[047]|35|4|5[1-5]|6011|62|65"
CALLING_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
IBAN_COUNTRIES = "AT|BE|BR|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
KEY_PREFIXES = (
    "AIza|AKIA|ASIA|gh[oprsu]_|github_pat_|glpat-|hf_|sk-|sk_live_|xox[abps]-"
)
PLACEHOLDERS = r"changeme|dummy|example|redacted|sample|xxxx|your|\*\*\*"
GIVEN_NAMES = (
    "Ahmed|Alice|Andreas|Camille|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|Fatima|François|Hans"
    "|Isabel|James|Javier|Jennifer|John|José|Juan|Julia|Jürgen|Klaus|Laura|Linda|Lucía|Maria|Marie|Mary"
    "|Michael|Mohammed|Nathalie|Olivia|Patricia|Paul|Peter|Pierre|Richard|Robert|Sabine|Sarah|Sophie"
    "|Susan|Thomas|Ursula|William|Wolfgang"
)
TITLES = "Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra"
INSTITUTIONS = "Airport|Bridge|College|Foundation|Hall|Hospital|Inc|Institute|Ltd|Museum|Park|University"
STREET_TYPES = "Ave|Avenue|Blvd|Boulevard|Drive|Lane|Rd|Road|Street"

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_CAPITALISED = r"\p{Lu}\p{Ll}++(?!\p{L})"
_CREDENTIALS = "api[ _-]?key|bearer|passwd|password|pwd|secret|token"
_MAIL_CUES = "contact|e-?mail|mail|reach|write"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
_NETWORK_CUES = "address|client|host|ip|ipv6|login"
_REFERENCE_CUES = "article|build|checksum|commit|hash|invoice|isbn|order|part|release|sha1?|sku|version"


def _rlike(pattern: str, column: str = "value") -> str:
    return f"{column} RLIKE {literal(pattern)}"


def _vote(personal: str = "false", impersonal: str = "false") -> str:
    return f"CASE WHEN {impersonal} THEN -1 WHEN {personal} THEN 1 ELSE 0 END"


def _binary_vote(condition: str) -> str:
    return f"IF({condition}, 1, -1)"


def _context_vote(personal: str, impersonal: str = _REFERENCE_CUES) -> str:
    """Build a vote expression that checks the three words before the candidate for cue words."""
    pattern_template = r"(?<!\p{{L}})(?:{})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"
    return _vote(
        *(
            _rlike(pattern_template.format(cues), "before")
            for cues in (personal, impersonal)
        )
    )


def _spelled_out_pattern(word: str) -> str:
    return rf" ?[\[(](?i:{word})[\])] ?| (?i:{word}) "


_VALID_OCTETS = (
    "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)
_LUHN_TERMS = f"transform(split(reverse({_DIGITS}), ''), (d, i) -> int(d) + i % 2 * (int(d) - IF(d > '4', 9, 0)))"
_PASSES_LUHN = f"length({_DIGITS}) BETWEEN 14 AND 19 AND aggregate({_LUHN_TERMS}, 0, (a, b) -> a + b) % 10 = 0"
_VALID_PHONE_LENGTH = f"length({_DIGITS}) BETWEEN 10 AND 15"
_IBAN_REMAINDER = (
    "aggregate(split(replace(substring(value, 5) || left(value, 4), ' '), ''), 0,"
    " (rest, symbol) -> (rest * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97)"
)


@dataclass(frozen=True)
class PiiKind:
    """A kind of personal data. Only texts that match ``hint`` are searched for its ``pattern``.

    A ``base`` kind is decided by its checksum alone, and so gives the label model known cases.
    """

    name: str
    pattern: str
    hint: str = "[0-9]"
    base: bool = False
    regex: str = "0"
    checksum: str = "0"
    gazetteer: str = "0"
    context: str = "0"


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        base=True,
        regex=_binary_vote(_rlike(r"\.[A-Za-z]{2,}+$")),
        checksum="1",
        gazetteer=_vote(
            _rlike(rf"(?i)@(?:{MAIL_PROVIDERS})\."),
            _rlike(f"(?i)^(?:{ROLE_MAILBOXES})@"),
        ),
        context=_context_vote(_MAIL_CUES),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        base=True,
        regex=_binary_vote(_rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$")),
        checksum=_binary_vote(_VALID_OCTETS),
        gazetteer=_vote(impersonal=_rlike(rf"^(?:{PRIVATE_NETWORKS})\.")),
        context=_context_vote(_NETWORK_CUES),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        base=True,
        regex=_vote(_rlike(r"^[0-9]{4}(?:[ -]?[0-9]{4}){3}$")),
        checksum=_binary_vote(_PASSES_LUHN),
        gazetteer=_vote(_rlike(f"^(?:{CARD_ISSUERS}).{{12}}")),
        context=_context_vote("amex|card|carte|karte|mastercard|tarjeta|visa"),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        base=True,
        regex=_vote(_rlike(r"^\+[1-9][0-9]{0,2}[ .(-]")),
        checksum=_binary_vote(_VALID_PHONE_LENGTH),
        gazetteer=_vote(_rlike(rf"^\+(?:{CALLING_CODES})")),
        context=_context_vote(_PHONE_CUES),
    ),
    PiiKind(
        "masked_email",
        rf"(?<![\w.+-])[\w.+-]++(?:{_spelled_out_pattern('at')})[\w-]++(?:(?:{_spelled_out_pattern('dot')}|\.)[\w-]++)++",
        hint=_spelled_out_pattern("at"),
        regex=_vote(_rlike(r"[\[(](?i:at)[\])]")),
        gazetteer=_vote(
            _rlike(rf"(?i)\b(?:{MAIL_PROVIDERS})\W+dot\b"),
            _rlike(rf"(?i)^(?:{ROLE_MAILBOXES})\b"),
        ),
        context=_context_vote(_MAIL_CUES),
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.-])\(?[0-9]{2,5}+\)?(?:[ .-][0-9]{2,8}+){1,4}+(?!\w)",
        regex=_vote(
            _rlike(
                r"^(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$|^0[1-9](?:[ .][0-9]{2}){4}$"
            ),
            _rlike(
                r"^(?:19|20)[0-9]{2}[.-]|^[0-9]{2}[.-][0-9]{2}[.-](?:19|20)[0-9]{2}$"
            ),
        ),
        checksum=_vote(impersonal=f"length({_DIGITS}) NOT BETWEEN 7 AND 12"),
        context=_context_vote(_PHONE_CUES),
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        checksum=_binary_vote(f"NOT {_rlike('^(?:000|666|9)|-00-|-0000')}"),
        context=_context_vote("security|ssn|taxpayer"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        checksum=_binary_vote(f"{_IBAN_REMAINDER} = 1"),
        gazetteer=_vote(impersonal=f"NOT {_rlike(f'^(?:{IBAN_COUNTRIES})')}"),
        context=_context_vote("account|compte|cuenta|iban|konto"),
    ),
    PiiKind(
        "long_ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        regex=_binary_vote(
            f"{_rlike('^[^:]{4}:.*:[^:]')} AND (contains(value, '::') OR size(split(value, ':')) = 8)"
        ),
        gazetteer=_vote(impersonal=_rlike("(?i)^f[c-f]")),
        context=_context_vote(_NETWORK_CUES),
    ),
    PiiKind(
        "secret",
        rf"(?<![\w-])(?:(?=[\w-]{{16}})(?=[A-Za-z_-]*+[0-9]|{KEY_PREFIXES})[\w-]++"
        r"|(?<=[=:] ?)(?<=(?i:passwd|password|pwd) ?[=:] ?)[^\s\"',;]{6,}+)",
        hint=f"[0-9=:_]|{KEY_PREFIXES}",
        regex=_vote(_rlike(r"^(?=.*[a-z])(?=.*[A-Z])(?=(?:\D*+\d){3})[^\W_]{24,}$")),
        gazetteer=_vote(_rlike(f"^(?:{KEY_PREFIXES})"), _rlike(f"(?i){PLACEHOLDERS}")),
        context=_context_vote(_CREDENTIALS),
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{GIVEN_NAMES})(?: {_CAPITALISED}){{1,2}}"
        rf"|(?<=\b(?:{TITLES})\.? ){_CAPITALISED}(?: {_CAPITALISED})?)",
        hint=rf"(?=[A-Z])(?:{GIVEN_NAMES}|{TITLES})\b",
        gazetteer=_vote(
            _rlike(f"^(?:{GIVEN_NAMES}) "),
            _rlike(f" (?:{INSTITUTIONS}|{STREET_TYPES})$"),
        ),
        context=_context_vote(
            f"dear|name|regards|signed|{TITLES.lower()}", "hotel|lake|saint|san|santa"
        ),
    ),
    PiiKind(
        "address",
        rf"(?<!\w)[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}",
        gazetteer=_binary_vote(_rlike(rf" (?:{STREET_TYPES})\b")),
        context=_context_vote("address|deliver|home|lives?|resides?|ship"),
    ),
)

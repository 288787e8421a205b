"""Weak-supervision labeling functions for PII spans: 1 for PII, -1 for not PII, 0 to abstain.

Three use patterns and validation checks, two use gazetteers, and four use the surrounding context.
Each relies on separate evidence. They are allowed to be noisy, because their accuracies are
estimated from how often they agree.
"""

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from frostline.llm.pii_spans import NAME_PREFIXES, Span, extract_digits, is_valid

FEATURE_BUCKETS = 1 << 14
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 4


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Cue words that precede each PII kind, in English, German, French and Spanish.
_CUES = {
    "email": _word_set("email mail contact write reach kontakt courriel correo"),
    "ip": _word_set("ip ipv host server client address login from"),
    "card": _word_set(
        "card visa mastercard amex credit debit kreditkarte carte tarjeta"
    ),
    "phone": _word_set(
        "phone tel telephone call reach dial mobile cell fax telefon téléphone teléfono"
    ),
    "secret": _word_set(
        "token secret key apikey password passwd passphrase bearer auth passwort"
    ),
    "iban": _word_set("iban account bank transfer konto compte cuenta"),
    "national_id": _word_set("ssn social security taxpayer tin"),
    "birth_date": _word_set(
        "born birth birthday dob geboren naissance née nacimiento nacido"
    ),
    "address": _word_set(
        "address lives live living resides ship deliver adresse dirección"
    ),
    "name": _word_set(
        "mr mrs ms dr prof name named regards sincerely " + NAME_PREFIXES.lower()
    ),
}
# Cue words that precede non-personal numbers and identifiers.
_NEGATIVE_CUES = _word_set(
    "version release build order invoice isbn doi serial sku ticket commit sha md checksum hash "
    "example section chapter page published updated"
)
# Words that typically follow a person's name, and units that follow a quantity.
_PERSON_CUES = _word_set(
    "said says wrote writes told asked replied who whose aged lives works died born signed md jr"
)
_UNITS = _word_set(
    "bytes cycles dollars euros items kg km miles ms people rows steps times units"
)
_ARTICLES = _word_set("a an the our your this der das ein eine une el los las una")
# Common given names and surnames.
_GIVEN_NAMES = _word_set(
    "alice ana anna antonio barbara camille carlos carmen charles daniel david elizabeth emily "
    "emma hans james jane javier jean jennifer john jose joseph juan julia jürgen klaus laura "
    "linda lucia maria marie mary michael michel mohammed patricia paul peter pierre richard "
    "robert sarah sophie stefan susan thomas ursula wei william"
)
_SURNAMES = _word_set(
    "bernard brown chen davis doe dubois fernandez fischer garcia gonzalez johnson jones khan "
    "lopez martin martinez meyer miller müller rodriguez schmidt schneider smith taylor wang "
    "weber williams wilson"
)
# Common surname prefixes and suffixes in several languages.
_SURNAME_PATTERN = re.compile(
    r" (?:Mc\w+|\w{2,}(?:ova|eva|ov|ovich|enko|escu|ski|sky|ska|poulos|sson|oglu|moto|yama|etti))$"
)
_STREET_TYPES = _word_set(
    "street st avenue ave road rd lane drive boulevard court place way square"
)
_EMAIL_TLDS = _word_set("com org net edu gov io uk de fr es")
# Access key prefixes of well-known services, and card number prefixes of the major networks.
_KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "eyJ",
)
_CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011")
_IBAN_COUNTRIES = _word_set("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
# Words found in the names of organizations, places and documents.
_NON_PERSON_WORDS = _word_set(
    "the apache association bank city college commons company corporation county department "
    "foundation general group inc institute international license ltd national new north public "
    "republic river school software south states united university version"
)


@dataclass(frozen=True)
class Candidate:
    """A candidate span's kind and text, with its lowercased words and context words."""

    kind: str
    text: str
    words: list[str]
    before: list[str]
    after: list[str]
    lead: str

    @classmethod
    def of(cls, text: str, span: Span) -> "Candidate":
        """Build a candidate from a span and its surrounding context."""
        prefix = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
        value = text[span.start : span.end]
        suffix = text[span.end : span.end + _CONTEXT_CHARS]
        words, before, after = (
            re.findall(r"[^\W\d_]+", s.lower()) for s in (value, prefix, suffix)
        )
        return cls(span.kind, value, words, before[-_CONTEXT_WORDS:], after[:1], prefix)


Labeler = Callable[[Candidate], int]


def well_formed(span: Candidate) -> int:
    """Vote on whether the span passes its kind's checksum or format check, if there is one."""
    text = span.text
    digits = extract_digits(span.text)
    match span.kind:
        case "ip" if ":" in text:
            valid = text.count(":") == 7 or text.count("::") == 1
        case "ip" | "card":
            valid = is_valid(span.kind, text)
        case "phone":
            national = re.fullmatch(
                r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|([0-9]{3}-){2}[0-9]{4}", text
            )
            valid = bool(national) or text[0] == "+" and is_valid("phone", text)
            return 1 if valid else -(text[0] == "+")
        case "iban":
            compact = text.replace(" ", "")
            valid = (
                int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97
                == 1
            )
        case "national_id":
            valid = (
                "000" < digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "email":
            valid = True
        case _:
            return 0
    return 1 if valid else -1


def varied(span: Candidate) -> int:
    """Vote -1 for placeholders (000-000-0000, repeated words) and 1 for random-looking secrets."""
    if span.kind in ("name", "address"):
        return -(len(set(span.words)) < len(span.words))
    chars = re.sub(r"[\W_]", "", span.text)
    if len(set(chars)) <= 2:
        return -1
    # A hex-only string is as likely to be a checksum as a key.
    if span.kind != "secret" or len(chars) < 20 or re.fullmatch("[0-9a-f]+", chars):
        return 0
    transitions = len(
        re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])", chars)
    )
    return 1 if 5 * transitions >= len(chars) else -1


def name_like(span: Candidate) -> int:
    """Vote 1 for a name whose last word has a common surname prefix or suffix."""
    return int(span.kind == "name" and bool(_SURNAME_PATTERN.search(" " + span.text)))


def listed(span: Candidate) -> int:
    """Vote 1 for a gazetteer match, and -1 for an unknown street type or card prefix."""
    match span.kind:
        case "name":
            return int(span.words[0] in _GIVEN_NAMES or span.words[-1] in _SURNAMES)
        case "address":
            return -1 if _STREET_TYPES.isdisjoint(span.words) else 1
        case "email":
            return int(not _EMAIL_TLDS.isdisjoint(span.words[-1:]))
        case "secret":
            return int(span.text.startswith(_KEY_PREFIXES))
        case "iban":
            return int(span.text[:2] in _IBAN_COUNTRIES)
        case "card":
            return -(not span.text.startswith(_CARD_PREFIXES))
    return 0


def impersonal(span: Candidate) -> int:
    """Vote -1 for names of organizations, places and documents."""
    return -(
        span.kind == "name"
        and not _NON_PERSON_WORDS.isdisjoint(span.words + span.after)
    )


def announced(span: Candidate) -> int:
    """Vote -1 if the span follows a negative cue, or else 1 if it follows a cue for its kind."""
    if not _NEGATIVE_CUES.isdisjoint(span.before[-2:]):
        return -1
    # Capitalized words are so common that only the immediately preceding word is informative.
    window = 1 + (span.before[-1:] == ["is"]) if span.kind == "name" else _CONTEXT_WORDS
    return int(not _CUES[span.kind].isdisjoint(span.before[-window:]))


def assigned(span: Candidate) -> int:
    """Vote 1 for a secret on the right-hand side of an assignment, regardless of variable name."""
    return int(
        span.kind == "secret" and bool(re.search(r"(?:= ?[\"']?|: ?[\"'])$", span.lead))
    )


def determined(span: Candidate) -> int:
    """Vote -1 for a name directly after an article, since personal names do not take one."""
    prev_word = span.lead.lower().split()[-1:]
    return -(span.kind == "name" and not _ARTICLES.isdisjoint(prev_word))


def followed(span: Candidate) -> int:
    """Vote 1 for a name followed by a person cue, and -1 for a number followed by a unit."""
    if span.kind == "name":
        return int(not _PERSON_CUES.isdisjoint(span.after))
    return -(span.kind in ("phone", "card") and not _UNITS.isdisjoint(span.after))


LABELERS = (
    *(well_formed, varied, name_like),
    *(listed, impersonal),
    *(announced, assigned, determined, followed),
)


def extract_features(span: Candidate, votes: list[int]) -> list[int]:
    """Return hashed features for the span classifier: the labeler votes, plus the span's shape,
    words and context, which let the classifier generalize beyond the labelers."""
    shape = re.sub(
        "[0-9]", "9", re.sub("[A-Z]", "A", re.sub(r"[^\W\dA-Z_]", "a", span.text))
    )
    span_features = [
        "",
        "shape " + re.sub(r"(.)\1+", r"\1", shape)[:12],
        f"length {len(span.text).bit_length()}",
        *(f"first {word}" for word in span.words[:1]),
        *(f"ending {word[-3:]}" for word in span.words[-1:]),
        *(f"before {word}" for word in span.before[-2:]),
        *(f"after {word}" for word in span.after),
    ]
    feature_names = [f"{span.kind} {feature}" for feature in span_features]
    for labeler, vote in enumerate(votes):
        if vote:
            feature_names += [
                f"vote {labeler} {vote}",
                f"{span.kind} vote {labeler} {vote}",
            ]
    return [zlib.crc32(name.encode()) % FEATURE_BUCKETS for name in feature_names]

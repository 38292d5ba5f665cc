"""Finding personal data by expanding anchors.

One Aho-Corasick pass over a text finds the few places where personal data can
sit: at-signs, plus signs, digits, URL schemes and cue words such as "account" or
"token". Small deterministic parsers then expand each anchor to the boundaries of
a candidate and validate it. Text without anchors costs one pass.

Kinds, in their order: ``email``, ``ip``, ``card``, ``phone``, and the spans that
only an anchor reveals: ``url`` (an address after a scheme) and ``account`` (an
identifier or secret that a cue word announces).
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import id_and_text, type_of

KINDS = ("email", "ip", "card", "phone", "url", "account")
CUES = ("account", "acct", "iban", "login", "passport", "password", "secret", "ssn", "token", "user id", "username",
        "api_key", "api key", "customer no", "member no")
SCHEMES = ("http://", "https://", "ftp://")

_NAME = string.ascii_letters + string.digits + "._%+-"
_MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"(?:https?|ftp)://[^\s<>\"'`]*[^\s<>\"'`.,;:!?)\]}]", re.IGNORECASE)
_ACCOUNT = re.compile(r"""(?:\s?(?:number|no\.?|id))?\s{0,3}[:=#]\s{0,3}["']?(?P<value>[A-Za-z0-9][A-Za-z0-9._/+-]{4,}[A-Za-z0-9])""",
                      re.IGNORECASE)
#: What may stand between a cue and an identifier that is checked by itself.
_LEAD = re.compile(r"""\.?(?:\s?(?:number|no\.?|id))?(?:\s{0,3}[:=#]\s{0,3}|\s{1,3})["']?""", re.IGNORECASE)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_GROUPS = re.compile(r"[0-9]{2,6}(?: [0-9]{2,6})+(?![A-Za-z0-9])")
_NUMBER = re.compile(r"[A-Za-z]{0,3}[0-9]{6,20}(?![A-Za-z0-9])")
_LOOK_BACK = 256

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of those before it."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _email(text: str, at: int, free: int) -> Span | None:
    """Expand an at-sign to both sides; ``free`` is where the last address ended."""
    reach = _LOOK_BACK
    while True:  # widen the look back while it is all name characters
        low = max(free, at - reach)
        start = low + len(text[low:at].rstrip(_NAME))
        if start > low or low == free:
            break
        reach *= 4
    found = _MAIL.match(text, start)
    return found.span() if found else None


def _valid_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _valid_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and luhn(digits)


def _valid_phone(found: str) -> bool:
    return 9 <= sum(c.isdigit() for c in found) <= 15


def _valid_iban(found: str) -> bool:
    solid = found.replace(" ", "")
    return len(solid) >= 15 and int("".join(str(int(c, 36)) for c in solid[4:] + solid[:4])) % 97 == 1


def _account(text: str, at: int) -> Span | None:
    """The identifier after a cue that ends at ``at``.

    After a colon or the like any solid value will do. Values in groups, and those after
    a plain blank, must have the checksum of a bank account or the length of a number.
    """
    lead = _LEAD.match(text, at)
    if lead:
        start = lead.end()
        found = _IBAN.match(text, start)
        value = found.group() if found else ""
        while value:  # capitals after the account may have been taken for a part of it
            if _valid_iban(value):
                return start, start + len(value)
            value = value.rpartition(" ")[0]
        found = _GROUPS.match(text, start)
        if found and 8 <= sum(c.isdigit() for c in found.group()) <= 20:
            return found.span()
    found = _ACCOUNT.match(text, at)
    if found:
        return found.span("value")
    found = _NUMBER.match(text, lead.end()) if lead else None
    return found.span() if found else None


@functools.lru_cache(maxsize=1)
def _anchors():
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        automaton.add_word(cue, ("cue", len(cue)))
    automaton.make_automaton()
    return automaton


def _ascii_lower(text: str) -> str:
    """Lower-case text of the same length, so that places stay the same."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data in a text, by start and then kind.

    Spans of one kind never overlap. Places count code points, the end is exclusive.
    """
    spans: list[tuple[int, str, int]] = []
    free = dict.fromkeys(KINDS, 0)  # where the last candidate of each kind ended

    def take(kind: str, found: Span | None, valid: Callable[[str], bool] | None = None) -> None:
        if found:
            free[kind] = found[1]
            if valid is None or valid(text[found[0]:found[1]]):
                spans.append((found[0], kind, found[1]))

    def match(pattern: re.Pattern, at: int) -> Span | None:
        found = pattern.match(text, at)
        return found.span() if found else None

    run_end = 0
    for end, (anchor, length) in _anchors().iter(_ascii_lower(text)):
        at = end - length + 1
        if anchor == "digit":
            # Only the first digit of a run starts a candidate, unless one has just ended before it.
            if at >= free["ip"] and (at > run_end or at == free["ip"] or at == 0):
                take("ip", match(_IP, at), _valid_ip)
            if at >= free["card"] and (at > run_end or at == free["card"] or at == 0):
                take("card", match(_CARD, at), _valid_card)
            run_end = at + 1
        elif anchor == "at":
            take("email", _email(text, at, free["email"]))
        elif anchor == "plus" and at >= free["phone"]:
            take("phone", match(_PHONE, at), _valid_phone)
        elif anchor == "scheme" and at >= free["url"]:
            take("url", match(_URL, at))
        elif anchor == "cue" and at >= free["account"] and not (at and text[at - 1].isalnum()):
            take("account", _account(text, end + 1), lambda value: any(c.isdigit() for c in value))
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(spans, key=lambda s: (s[0], order[s[1]]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, spans) per input row; ``spans`` lists start, kind and end.

    Null, empty and clean texts have an empty list. Repeated rows each get their row.
    """
    rows = id_and_text(docs, id_col, text_col)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[{"start": s, "kind": k, "end": e} for s, k, e in find_spans(text)] for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": found})

    return rows.mapInPandas(scan, f"doc_id {type_of(rows, 'doc_id')}, "
                                  "spans array<struct<start: bigint, kind: string, end: bigint>>")


def mask_text(text: str) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names all."""
    out, done = [], 0
    merged: list[list] = []
    for start, kind, end in find_spans(text):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([start, kind, end])
    for start, kind, end in merged:
        out += [text[done:start], f"<{kind.upper()}>"]
        done = end
    return "".join(out) + text[done:]


def masked(text: Column) -> Column:
    """A text column with personal data masked; null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text, na_action="ignore")

    return mask(text)

"""Find and mask personal data, also where it is disguised.

Plain e-mail addresses, IPv4 addresses, card and phone numbers are found by pattern. Then
small transducers undo disguises: look-alike characters, spelled digits, and "at" and "dot"
in words. They keep the source offset of every character, so what the same patterns find in
the restored text is reported as a span of the original.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХУавекмнорстхуіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧαορν", "ABEKMHOPCTXYabekmhopctxyijsABEZHIKMNOPTYXaopv", strict=True))
DISGUISED_CHARACTER = re.compile("[" + "".join(LOOK_ALIKES) + "！-～․‐-―]")
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9", "plus": "+"}
SPELLED_RUN = re.compile(r"\b(?:(?:" + "|".join(SPELLED) + r"|[0-9]{1,4})\b[ ,-]{0,2}){8,}", re.IGNORECASE)
SPELLED_WORD = re.compile(rf"({'|'.join(SPELLED)})(?:[ ,-]{{1,2}}(?={'|'.join(SPELLED)}|[0-9]))?", re.IGNORECASE)
AT, DOT = (rf"(?i: {{0,2}}[\[({{] {{0,2}}(?:{word}|{sign}) {{0,2}}[\])}}] {{0,2}}| {word} )" for word, sign in (("at", "@"), ("dot", r"\.")))
LOCAL, LABEL = "[A-Za-z0-9._%+-]{1,64}", "[A-Za-z0-9-]{1,63}"
SPELLED_ADDRESS = re.compile(rf"(?<![A-Za-z0-9._%+-]){LOCAL}(?:{DOT}{LOCAL}){{0,5}}(?P<at>{AT}|@)(?P<domain>{LABEL}(?:(?:{DOT}|\.){LABEL})+)")
#: With bare words for its marks, an address must end in a country's or one of these other top domains.
TOP_DOMAINS = frozenset(
    "com org net edu gov mil int info biz name pro aero coop museum jobs mobi travel tel cat asia post arpa example test invalid "
    "app dev page blog shop store online site website tech cloud email xyz club live life world today news media agency company group team work works "
    "space top vip wiki art design studio digital network systems solutions services support center community foundation institute academy school university "
    "health care clinic bank finance law legal berlin hamburg koeln cologne bayern ruhr saarland wien tirol swiss paris bzh corsica alsace london scot wales irish "
    "madrid barcelona gal eus amsterdam frl brussels vlaanderen gent moscow tokyo osaka kyoto nyc miami boston vegas sydney melbourne "
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz "
    "de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it "
    "je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz "
    "om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz "
    "ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw".split()
)
#: "at the dot in" names no host, and www only begins a web address.
NO_HOSTS = frozenset("the a an this that these those each every his her its my your our their www".split())
#: Words that stand before a bare "at" without being a name: "visit us at", "look at", "more at".
NO_NAMES = frozenset(
    "i me you he him she her it we us they them this that these those here there home now today tomorrow tonight soon online back up down in out on off over "
    "is are was were be been am being look looks looked looking stay stays stayed live lives lived work works worked working meet meets met see saw seen "
    "find finds found visit visits visited join joined arrive arrived start starts started available information info details more less only also and or but not "
    "all any each everyone everything open opens closed held hosted based listed sold page site website shop store blog docs news".split()
)
#: In front of an address whose domain is written plainly, one of these says that it is one. A name with a digit or a mark, such as jane.doe, needs none.
MAIL_CUE = re.compile(r"\b(?:e-?mails?|mails?|mailto|write|wrote|contact|reach|address|message|send|sent|reply|forward)\b", re.IGNORECASE)
CUE_DISTANCE = 40
MARK = re.compile(f"(?P<at>{AT})|(?P<dot>{DOT})")
#: Part of every spelled address.
MAY_HOLD_ADDRESS = re.compile(rf"(?:{AT}|@){LABEL}(?:{DOT}|\.)[A-Za-z0-9-]")
NEXT_LABEL = re.compile(rf"(?:{DOT}|\.)({LABEL})")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield Span("email", start, done)
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) << (i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Undisguised personal data: leftmost, without overlaps within a kind, by kind and place."""
    found = list(_emails(text))
    first = DIGIT.search(text)
    if not first:
        return found
    for match in IP.finditer(text, first.start()):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
            found.append(Span("ip", *match.span()))
    for match in CARD.finditer(text, first.start()):
        digits = match.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(Span("card", *match.span()))
    if "+" in text:
        found += [Span("phone", *match.span()) for match in PHONE.finditer(text) if 8 <= len(DIGIT.findall(match.group())) <= 15]
    return found


class Restored:
    """A text with some parts replaced, which knows where each character comes from."""

    def __init__(self, text: str):
        self.text = text
        #: Where the source of each character begins and ends, and whether it replaces what was there; None while nothing is replaced.
        self.origins: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def replace(self, parts: list[tuple[int, int, str]]) -> None:
        """Replace ordered, separate parts (start, end, new text) of this text."""
        if not parts:
            return
        pieces, at = [], 0
        for start, end, new in parts:
            pieces += [self.text[at:start], new]
            at = end
        size = np.arange(len(self.text), dtype=np.int32)
        begins, ends, replaced = self.origins or (size, size + 1, np.zeros(len(size), bool))
        self.text = "".join([*pieces, self.text[at:]])
        first, stop = np.array([part[:2] for part in parts]).T
        lengths = [len(new) for _, _, new in parts]
        edges = np.zeros(len(size) + 1, np.int8)
        edges[first] += 1
        edges[stop] -= 1
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        place = np.repeat(np.searchsorted(kept, first), lengths)
        self.origins = (np.insert(begins[kept], place, np.repeat(begins[first], lengths)), np.insert(ends[kept], place, np.repeat(ends[stop - 1], lengths)), np.insert(replaced[kept], place, True))


def _look_alike(character: str) -> str:
    if "‐" <= character <= "―":
        return "-"
    return LOOK_ALIKES.get(character) or unicodedata.normalize("NFKC", character)[:1]


def _end_of_address(address: re.Match[str]) -> int:
    """Where a spelled address ends, or -1 if it is none, such as "visit us at example.com".

    Capitals after a full stop, as in "at home.In", begin a sentence.
    """
    if re.search(r"[\[({]", address.group()):
        return address.end()
    name = address.string[address.start() : address.start("at")]
    if "@" not in address["at"]:
        words = re.findall(r"[^\W_]+", name.lower())
        if not words or words[-1] in NO_NAMES:
            return -1
        cued = MAIL_CUE.search(address.string, max(0, address.start() - CUE_DISTANCE), address.start())
        if not (cued or re.search(rf"[0-9._+-]|{DOT}", name.strip(".-")) or re.search(DOT, address["domain"])):
            return -1
    if re.match(LABEL, address["domain"]).group().lower() in NO_HOSTS:
        return -1
    ends = [m.end() for m in NEXT_LABEL.finditer(address["domain"]) if m[1].lower() in TOP_DOMAINS and not m[1].istitle()]
    return address.start("domain") + ends[-1] if ends else -1


def disguised_spans(text: str) -> list[Span]:
    """Personal data that only shows once disguises are undone."""
    restored = Restored(text)
    if not text.isascii() and DISGUISED_CHARACTER.search(text):
        restored.replace([(m.start(), m.end(), _look_alike(m.group())) for m in DISGUISED_CHARACTER.finditer(text)])
    if MAY_HOLD_ADDRESS.search(restored.text):
        addresses = [(a.start(), _end_of_address(a)) for a in SPELLED_ADDRESS.finditer(restored.text)]
        restored.replace([(start + m.start(), start + m.end(), "@" if m["at"] else ".") for start, end in addresses if end >= 0 for m in MARK.finditer(restored.text[start:end])])
    runs = list(SPELLED_RUN.finditer(restored.text))
    if runs:
        restored.replace([(run.start() + m.start(), run.start() + m.end(), SPELLED[m[1].lower()]) for run in runs for m in SPELLED_WORD.finditer(run.group())])
    if restored.origins is None:
        return []
    begins, ends, replaced = restored.origins
    return [Span(kind, int(begins[start]), int(ends[end - 1])) for kind, start, end in plain_spans(restored.text) if replaced[start:end].any()]


def personal_spans(text: str) -> list[tuple[Span, bool]]:
    """All spans by kind and place, and whether each is undisguised. Disguised ones don't overlap plain ones of their kind."""
    plain = plain_spans(text)
    more = [s for s in disguised_spans(text) if not any(p.kind == s.kind and p.start < s.end and s.start < p.end for p in plain)]
    return sorted([(s, True) for s in plain] + [(s, False) for s in more], key=lambda x: (KINDS.index(x[0].kind), x[0].start)) if more else [(s, True) for s in plain]


def masked(text: str) -> str:
    """The text with a mark such as [EMAIL] in place of all personal data; overlapping spans get the mark of the first."""
    pieces, at = [], 0
    for span, _ in sorted(personal_spans(text), key=lambda x: x[0].start):
        if span.start >= at:
            pieces += [text[at : span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*pieces, text[at:]])


def with_personal_spans(docs: DataFrame, text_column: str = "text", spans_column: str = "personal") -> DataFrame:
    """docs with an array of (kind, start, end, plain) per row, in code points, by kind and place.

    Null and empty texts have none. A column that is called spans_column already is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_column, spans_column)]
    item = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("plain", T.BooleanType())])
    schema = T.StructType([*(docs.schema[c] for c in (*kept, text_column)), T.StructField(spans_column, T.ArrayType(item))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() | {"plain": plain} for s, plain in personal_spans(text.as_py() or "")] for text in batch.column(text_column)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*kept, text_column)), pa.array(spans, kind)], schema.names)

    return docs.mapInArrow(find, schema)


def with_masked_text(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """docs with all personal data masked in text_column; null texts stay null."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t.as_py()) if t.is_valid else None for t in batch.column(text_column)], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text_column), text_column, texts)

    return docs.mapInArrow(mask, docs.schema)

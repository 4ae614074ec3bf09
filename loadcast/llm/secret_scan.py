"""Find credentials in documents.

Known shapes (assignments to password-like names, access key ids, long hexadecimal strings) are
matched as patterns. Beyond those, strings near sensitive words, and strings right beside a credential, are
judged by their novelty: the bytes that a string adds to the compressed size of its surroundings, with a
Zstandard dictionary of common identifiers. Names, paths and words compress well there; random keys don't.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.words import map_text

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
# The next piece of an assigned value beyond the characters of ASSIGN: up to its closing quote or white space, or else
# up to a separator.
NEXT_PIECE = {
    '"': re.compile(r'[^\S\n]*(?:\\.|[^"\\\s])+(?=[^"\n]*")'),
    "'": re.compile(r"[^\S\n]*(?:\\.|[^'\\\s])+(?=[^'\n]*')"),
    "": re.compile(r"""[^\s"'`<>()\[\]{},;&|\\]+"""),
}
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

# Words that make a random-looking string next to them suspicious.
SENSITIVE = (
    "access_key", "auth", "bearer", "certificate", "client_id", "connection", "credential", "encryption", "passphrase",
    "passwd", "password", "private", "secret", "session_id", "signature", "signing", "token", "api key", "apikey", "api_key",
)
SENSITIVE_WORD = re.compile("|".join(SENSITIVE), re.ASCII | re.IGNORECASE)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~!@%^-]{16,}")
MIN_CANDIDATE = 16
# Paths and compound names consist of words and numbers between these.
JOINTS = re.compile(r"[/_=-]+")
MIN_MIXED = 8

# Keys are often wrapped into lines of one length (64 or more); the last line can be too short for a candidate.
MIN_WRAPPED = 60
BETWEEN_LINES = re.compile(r"(?:\\[nr]|\W)*")
LAST_LINE = re.compile(r"""(?:\r?\n[ \t]*|(?:\\r)?\\n)((?:[A-Za-z0-9+/=]{4}){1,3})(?=[ \t\r]*(?:[\n\\"']|\Z))""")

# Common words of code and configuration, which prime the compressor.
IDENTIFIERS = (
    "abstract access account address admin algorithm allowed application argument array assert async attribute "
    "authorization await backend balance base64 binary boolean bucket buffer cache callback certificate character class "
    "client cluster command commit config configuration connection console const container content context cookie "
    "counter create credentials currency current customer database datetime debug decode default delete description "
    "development directory document domain download element email enable encode encoding endpoint environment error "
    "example exception execute export expression extends false feature field filename filter final finally float format "
    "function generate global handler header height hostname identifier image implements import include index instance "
    "integer interface internal invalid iterator javascript keyword language length library license local location "
    "logger machine manager master maximum memory message method minimum module namespace network notification null "
    "number object option output override package parameter parent password pattern payload permission pointer port "
    "position prefix primary private process production profile project property protected protocol provider proxy "
    "public python query queue random readonly receive record reference register release remote repository request "
    "required resource response result return runtime schema script search secret section select sequence server service "
    "session setting signature source standard static status storage string struct suffix switch system table target "
    "template temporary terminal testing thread timeout timestamp token transaction transfer true type undefined unique "
    "update upload username utility validate value variable vector version virtual warning website width window worker "
    "https://www. http://localhost: .com/ .org/ .json .yaml .html /usr/local/bin/ /home/user/ 0123456789 abcdefghijklmnopqrstuvwxyz"
)


class Novelty:
    """Compressed bytes that a string adds to its surroundings, per character."""

    def __init__(self, identifiers: str = IDENTIFIERS, reach: int = 200):
        words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.size = lambda text, c=zstandard.ZstdCompressor(level=19, dict_data=words): len(c.compress(text.encode()))
        self.reach = reach

    def __call__(self, text: str, start: int, end: int) -> float:
        around = text[max(0, start - self.reach) : start] + text[end : end + self.reach]
        return (self.size(around + text[start:end]) - self.size(around)) / (end - start)


def is_mixed(string: str, size: int = 1) -> bool:
    """Whether some part of at least ``size`` characters has both letters and digits."""
    parts = (p for p in JOINTS.split(string) if len(p) >= size)
    return any(any(c.isdigit() for c in p) and any(c.isalpha() for c in p) for p in parts)


def end_of_value(text: str, start: int, end: int, novelty: Novelty, min_novelty: float) -> int:
    """Where the assigned value at ``start`` really ends, if its pattern stopped at ``end``.

    It goes on as long as its pieces are novel; beyond white space they must mix letters and digits, as words don't.
    """
    quote = text[start - 1] if text[start - 1] in "\"'" else ""
    piece = NEXT_PIECE[quote].match(text, end) or NEXT_PIECE[""].match(text, end)
    while piece and (not piece[0][0].isspace() or is_mixed(piece[0])) and novelty(text, end, piece.end()) >= min_novelty:
        end = piece.end()
        piece = NEXT_PIECE[quote].match(text, end) if quote else None
    return end


def strings_to_judge(text: str, near: int) -> list[tuple[int, int, bool]]:
    """(start, end, whether a sensitive word is near) of each long string; a word that one contains divides it."""
    words = [m.span() for m in SENSITIVE_WORD.finditer(text)]
    ends = [b for _, b in words]
    out = []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        k = bisect_right(ends, start)
        after = k > 0 and start <= ends[k - 1] + near
        if after or k == len(words) or words[k][0] >= end:
            out.append((start, end, after or (k < len(words) and words[k][0] <= end + near)))
        else:
            parts = ((start, words[k][0]), (words[k][1], end))
            out += [(a, b, True) for a, b in parts if b - a >= MIN_CANDIDATE]
    return out


def novel_spans(
    text: str, novelty: Novelty, min_novelty: float, near: int, known: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Strings that are novel enough, near a sensitive word or right beside another credential.

    They must mix letters and digits, but for further lines of a wrapped key. Those wholly inside the spans ``known`` are left out.
    """
    covered: list[tuple[int, int]] = []
    for a, b in sorted(known):
        if covered and a <= covered[-1][1]:
            a, b = covered[-1][0], max(b, covered.pop()[1])
        covered.append((a, b))
    begins = [a for a, _ in covered]
    strings = strings_to_judge(text, near)
    todo = [(i, False) for i, s in enumerate(strings) if s[2]]
    tried, taken, out = set(), set(), []
    while todo:
        i, wrapped = todo.pop()
        if i in taken or (i, wrapped) in tried:
            continue
        tried.add((i, wrapped))
        start, end, _ = strings[i]
        k = bisect_right(begins, start) - 1
        if k < 0 or end > covered[k][1]:
            if not (wrapped or is_mixed(text[start:end], MIN_MIXED)) or novelty(text, start, end) < min_novelty:
                continue
            out.append((start, end))
        taken.add(i)
        for k in (i - 1, i + 1):
            if 0 <= k < len(strings) and k not in taken:
                other = strings[k]
                if BETWEEN_LINES.fullmatch(text, min(end, other[1]), max(start, other[0])):
                    todo.append((k, other[1] - other[0] == end - start >= MIN_WRAPPED))
        if end - start >= MIN_WRAPPED and (last := LAST_LINE.match(text, end)) and novelty(text, *last.span(1)) >= min_novelty:
            out.append(last.span(1))
    return out


def find_spans(text: str, novelty: Novelty, min_novelty: float = 0.7, near: int = 80) -> list[tuple[int, int, int, int]]:
    """(start, end, number of the kind, start of the value) in order, in code points, ends exclusive."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [(*m.span(), 0, m.start(1)) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), 1, m.start()) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2, m.start()) for m in HEX.finditer(text)]
    found += [(value, end, 3, value) for _, b, k, value in found if k == 0 and (end := end_of_value(text, value, b, novelty, min_novelty)) > b]
    if any(word in lower for word in SENSITIVE):
        found += [(a, b, 3, a) for a, b in novel_spans(text, novelty, min_novelty, near, [x[:2] for x in found])]
    return sorted(found, key=lambda x: (x[0], x[2]))


def find_secrets(docs: DataFrame, min_novelty: float = 0.7, redact: str | None = None) -> DataFrame:
    """``docs`` with ``secrets``: kind, start, end and value start of each secret, in order; in code points, ends exclusive.

    Kinds: ``assign`` (the whole assignment), ``access``, ``hex``, ``novel``. Null and empty texts have none.
    With ``redact``, the text's secret values are replaced by it; names assigned to stay. Existing
    columns called ``secrets`` are replaced.
    """

    def run(texts: pa.Array) -> list:
        novelty = Novelty()
        spans, clean = [], []
        for text in texts.to_pylist():
            found = find_spans(text, novelty, min_novelty) if text else []
            spans.append([{"kind": KINDS[k], "start": a, "end": b, "value_start": v} for a, b, k, v in found])
            if redact is not None:
                at, parts = 0, []
                for v, b in sorted((v, b) for _, b, _, v in found):
                    if v >= at:
                        parts += [text[at:v], redact]
                    at = max(at, b)
                clean.append("".join([*parts, text[at:]]) if found else text)
        return [pa.array(spans, SPANS)] + ([pa.array(clean, pa.string())] if redact is not None else [])

    added = "secrets array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
    return map_text(docs, run, added if redact is None else f"{added}, text string")


SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64())])
)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(docs).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "novel")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

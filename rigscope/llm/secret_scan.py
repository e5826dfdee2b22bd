"""Find secrets in texts by pattern and by novelty.

Three patterns catch assignments, access keys and long hexadecimal numbers. Other
strings near a word such as "bearer" or "credential" are measured by what they
add to a zstandard frame whose dictionary holds common identifiers and the text
around them: names and prose repeat what is known, a secret does not. The body of
a private key block is a secret as a whole.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: An equals sign is part of a candidate only as padding; elsewhere a name ends there.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----\s*+((?:(?!-----).)*+)-----END", re.S)
#: Between the parts of one secret: line ends, also written as escapes, quotes and dots.
_JOINT = re.compile(r"""[\s"'\\.,+>]{0,40}""")
_SENSITIVE = re.compile(r"auth|bearer|credential|passphrase|private|pwd|secret|session|signature|signing|token|key\b", re.A | re.I)
#: Characters before a candidate in which a sensitive word counts.
_NEAR = 48
#: Characters on either side that serve as dictionary.
_AROUND = 2000
#: Bytes that a secret adds for each of its characters.
MIN_NOVELTY = 0.7
#: Long secrets of few different characters add less than that, but at least
#: this share of what random text of the same characters and length adds.
MIN_OF_RANDOM = 0.9
_IDENTIFIERS = """
access account address algorithm application argument array attribute authorization boolean buffer callback class
client command component config configuration connection constant constructor container content context control
controller cookie create credential current database default definition delete description directory document
element enable encoding endpoint environment error event example exception export factory function generate get
handler header height identifier implementation import index initialize instance integer interface internal item
iterator key language length library list listener local location logger manager message method model module name
namespace null number object operation option output package parameter parent password path pattern permission
placeholder position private process property protocol provider public query reference register remove request
resource response result return schema secret security select sequence server service session setting signature
source standard static status string structure system table template test text thread time timestamp token type
undefined unique update url user username utils value variable version virtual width window worker your_key_here
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 http:// https:// www. .com .org
""".encode()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost, non-overlapping matches of each pattern. An assignment to fewer
    than 8 characters is no secret, yet hides what overlaps it."""
    return ([("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
            + [("access", *m.span()) for m in _ACCESS.finditer(text)]
            + [("hex", *m.span()) for m in _HEX.finditer(text)])


def is_novel(text: str, start: int, end: int, repeats: bool = True) -> bool:
    """Whether ``text[start:end]`` adds as many compressed bytes as a secret does. Without
    ``repeats`` copies of it nearby do not make it known."""
    around = text[max(0, start - _AROUND):start] + "\n" + text[end:end + _AROUND]
    if not repeats:
        around = around.replace(text[start:end], "")
    known = zstandard.ZstdCompressionDict(_IDENTIFIERS + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters.from_level(19, write_content_size=False, write_dict_id=False)
    compressor = zstandard.ZstdCompressor(dict_data=known, compression_params=parameters)

    def added(value: str) -> int:
        return len(compressor.compress(value.encode())) - len(compressor.compress(b""))

    value, length = text[start:end], end - start
    return (found := added(value)) >= MIN_NOVELTY * length or found >= MIN_OF_RANDOM * added(
        "".join(random.Random(length).choices(sorted(set(value)), k=length)))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets by start, in characters, ``end`` exclusive."""
    text = text or ""
    spans = base_spans(text)
    spans += [("novel", m.start(1), m.start(1) + len(m[1].rstrip())) for m in _KEY_BLOCK.finditer(text) if _CANDIDATE.search(m[1])]
    taken = sorted((start, end) for _, start, end in spans)
    reach = next_taken = 0  # the end of all spans that start before the candidate's end, and how many do
    context = -1  # end of the last candidate near a sensitive word
    for m in _CANDIDATE.finditer(text):
        value, (start, end) = m[0], m.span()
        while next_taken < len(taken) and taken[next_taken][0] < end:
            reach = max(reach, taken[next_taken][1])
            next_taken += 1
        # What directly follows such a candidate, like the next line of a key, shares its context.
        if not (_SENSITIVE.search(text, max(0, start - _NEAR), start) or context >= 0 and _JOINT.fullmatch(text, context, start)):
            continue
        context = end
        if (re.search(r"\d", value) and re.search(r"[A-Za-z]", value)
                and reach <= start
                and is_novel(text, start, end)):
            spans.append(("novel", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``), for every row.

    A null text has no spans. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in part["text"]]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; no row is dropped.

    Of an assignment only the value goes, and only if it looks drawn at random: code
    like ``token = reader.next_token()`` stays as it is.
    """
    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda text: text if text is None else _without(text, mark))

    return docs.withColumn("text", cleaned("text"))


def _without(text: str, mark: str) -> str:
    out, at = [], 0
    for kind, start, end in find_secrets(text):
        if kind == "assign":
            start, end = _ASSIGN.match(text, start).span(2)
            value = text[start:end]
            if not (re.search(r"\d", value) and re.search(r"[A-Za-z]", value) and is_novel(text, start, end, repeats=False)):
                continue
        if end > at:
            out += [text[at:start], mark] if start >= at else []
            at = end
    return "".join([*out, text[at:]])

"""Finds credentials in texts: by their known forms, and by how little context explains them.

Strings in a sensitive context are compressed with the text around them and a
list of common identifiers as the dictionary. A name or path that code repeats
adds a few bytes to the compressed text; a key or password adds nearly all of its own.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.inputs import texts
from pickwise.sources.tables import read_table

#: Known forms, in the order in which spans that start together are listed; a match whose last group is
#: shorter than the number given is dropped.
FORMS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
NOVEL = "novel"
KINDS = [*FORMS, NOVEL]

_ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Sensitive words count as parts of identifiers too: between underscores, digits and camel-case steps. The
# longer ones also count when glued to other letters on one side (dbpassword, passwordhash).
_STEP = r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"
_BEGIN, _END = rf"(?:(?<![A-Za-z])|{_STEP})", rf"(?:(?![A-Za-z])|{_STEP})"
_LONG = "(?i:secrets?|tokens?|passwords?|passwd|pwd|credentials?|signatures?)"
_SHORT = "(?i:keys?|(?:api|access|account)keys?|auth|authorization|bearer|private)"
_SENSITIVE = re.compile(f"{_BEGIN}{_SHORT}{_END}|{_BEGIN}{_LONG}|{_LONG}{_END}")
_SENSITIVE_PARTS = ("key", "secret", "token", "passw", "pwd", "credential", "auth", "bearer", "private", "signature")
LEAST = 16  # characters of a candidate
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % (LEAST - 2))
REACH = 64  # characters between a sensitive word and a candidate at most, on either side
NAME = 48  # characters at a candidate's start that may be the name of what follows
WORD = 16  # more than the longest sensitive word
SAMPLE = 4096  # characters of the random string that a longer candidate is compared with
AROUND = 512  # characters of text on either side that may explain a candidate

#: Names that code uses near credentials without being one.
IDENTIFIERS = (
    "password username token secret key value config settings environment process.env os.environ getenv "
    "authorization authentication bearer client_id client_secret access_token refresh_token api_key private_key "
    "public_key signature certificate connection_string database hostname localhost example placeholder "
    "your_api_key_here changeme undefined null true false function return import export class static final "
    "https://www.example.com/ http://localhost:8080/ /usr/local/bin /home/user/ application/json Content-Type "
    "0123456789abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 1234567890"
).encode()


def _added(own: str, known: bytes) -> int:
    """The bytes that a string adds to compressed text when ``known`` came before it."""
    words = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False)
    return len(packer.compress(own.encode())) - len(packer.compress(b""))


def alphabet(text: str) -> str:
    """The characters that a string is drawn from, as far as it shows."""
    for digits in ("0123456789abcdef", "0123456789ABCDEF"):
        if set(text) <= set(digits):
            return digits
    kinds = (string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/")
    return "".join(kind for kind in kinds if not set(kind).isdisjoint(text))


def novelty(candidate: str, around: str) -> float:
    """How much of a string its surroundings leave unexplained: 1 for a random string, about 0 for a copy.

    It is the bytes that the string adds to the compressed text, against those that a random string
    of the same length and alphabet adds.
    """
    length = min(len(candidate), SAMPLE)
    drawn = "".join(random.Random(length).choices(alphabet(candidate), k=length))
    return _added(candidate, IDENTIFIERS + around.encode()) / (_added(drawn, IDENTIFIERS) * len(candidate) / length)


def reads_as_name(candidate: str) -> bool:
    """Whether a string looks made of words, as names and paths are, with two numbers at most.

    Few random strings do: of those of 24 small letters and digits, about one in 700.
    """
    parts = re.findall("[A-Z]?[a-z]+|[A-Z]+|[0-9]+", candidate)
    if sum(map(len, parts)) < 3 * len(parts) or sum(part.isdigit() for part in parts) > 2:
        return False
    return not re.search("[b-df-hj-np-tv-xz]{4}", candidate, re.I)


def unspeakable(candidate: str) -> bool:
    """Whether over a quarter of a string stands in runs of four or more consonants, as in hardly any name."""
    return sum(map(len, re.findall("[b-df-hj-np-tv-xz]{4,}", candidate, re.I))) > len(candidate) / 4


def surroundings(text: str, begin: int, end: int) -> str:
    """The text around a candidate that may explain it.

    A key that stands there again doesn't explain itself, so its copies are taken out; a name's stay.
    """
    own = text[begin:end].rstrip("=")
    if reads_as_name(own):
        return text[max(0, begin - AROUND) : begin] + "\n" + text[end : end + AROUND]
    reach = AROUND + len(own)  # copies that the edge would cut are found whole
    before, after = text[max(0, begin - reach) : begin].replace(own, " "), text[end : end + reach].replace(own, " ")
    return before[-AROUND:] + "\n" + after[:AROUND]


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Begin and end of each string without meaning that a sensitive word stands close to, or begins.

    Each string is looked at once, whatever it holds, so the time grows with the text's length.
    """
    for match in _CANDIDATE.finditer(text):
        begin, end = match.span()
        named = [word.end() for word in _SENSITIVE.finditer(text, begin, min(end, begin + NAME))]
        if named:  # as in client_secret_Xy...: what follows the name counts
            rest = named[-1]
            while rest < end and text[rest] in "_-":
                rest += 1
            if end - rest >= LEAST and not reads_as_name(text[rest:end]):
                yield rest, end
                continue
        own = text[begin:end]
        if len(own) < LEAST or not re.search("[A-Za-z]", own) or (named and reads_as_name(own)):
            continue
        if not re.search("[0-9]", own) and not unspeakable(own):
            continue
        before = _SENSITIVE.search(text, max(0, begin - REACH - WORD), begin)
        if before or _SENSITIVE.search(text, end, end + REACH):
            yield begin, end


def find_secrets(text: str, threshold: float = 0.8) -> list[tuple[str, int, int]]:
    """(kind, begin, end) of each secret, by begin and then kind; positions are code points.

    Kinds are the known forms, each leftmost and non-overlapping, and ``novel``: a string of 16 or
    more letters, digits and the like that is no name, close to a sensitive word, outside every known
    form, whose novelty reaches ``threshold``.
    """
    low = text.lower() if text.isascii() else text.encode().lower().decode()
    found = []
    for kind, (form, least) in FORMS.items():
        if (kind == "assign" and not any(x in low for x in _ASSIGNED)) or (kind == "access" and "AKIA" not in text):
            continue
        found += [(kind, m.start(), m.end()) for m in form.finditer(text) if len(m[m.lastindex]) >= least]
    if any(x in low for x in _SENSITIVE_PARTS):
        covered = sorted((begin, end) for _, begin, end in found)
        ends = list(accumulate((end for _, end in covered), max))  # the furthest end so far
        for begin, end in candidates(text):
            earlier = bisect_left(covered, (end, 0))
            if earlier and ends[earlier - 1] > begin:
                continue
            if novelty(text[begin:end], surroundings(text, begin, end)) >= threshold:
                found.append((NOVEL, begin, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(text: Column | str, threshold: float = 0.8) -> Column:
    """The secrets of a text as an array of (kind, begin, end); null counts as empty."""

    @F.arrow_udf("array<struct<kind:string,begin:long,end:long>>")
    def scan(batch: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "begin", "end"), s)) for s in find_secrets(x.as_py() or "", threshold)] for x in batch]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())])))

    return scan(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def secrets_found(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form, their digest, and all spans as text.

    A null or empty text has none. Repeated rows are each returned, and an empty table gives no rows.
    """

    def of(kind: str) -> Column:
        return F.filter("found", lambda s: s["kind"] == kind)

    known = F.filter("found", lambda s: s["kind"] != NOVEL)
    return texts(docs).select("doc_id", secret_spans("text").alias("found")).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the texts of the ``documents`` table hold credentials."""
    return secrets_found(read_table(spark, data_dir, "documents"))

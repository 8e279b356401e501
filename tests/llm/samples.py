"""Small made-up texts with odd cases, and the plain ways to work out what the operators return."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        # Names that operators use themselves, to see that they don't clash.
        T.StructField("keep_id", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("length", T.StringType()),
    ]
)


def invented(words: int, seed: int) -> str:
    """Made-up words of syllables, with some punctuation and line breaks."""
    draw = random.Random(seed)
    parts = ["th", "er", "on", "an", "re", "é", "ö", "st", "ing"]
    text = [("".join(draw.choices(parts, k=draw.randint(1, 3))) + draw.choice(["", "", "", ",", "."])) for _ in range(words)]
    return "".join(word + draw.choice([" ", " ", " ", "\n"]) for word in text).strip()


def odd_texts() -> list[tuple[int, str | None]]:
    base, long = invented(60, 1), invented(4000, 2)
    return [
        (0, base),
        (1, base.upper()),
        (2, base.upper().lower()),
        (3, None),
        (4, ""),
        (5, "  \n\t "),
        (6, "One"),
        (7, "one two"),
        (8, "one\x0btwo\x0cthree\x1cfour five"),
        (9, long),
        (10, long + " end"),
        (11, invented(30, 3) + " " + base + " " + invented(30, 4)),
        (12, base + " " + base),
        (13, "É È ß ſ K İ ΑΣ 漢字 \U0001f600 it's don't 12ab <|endoftext|> H̱"),
        (14, "word " * 300),
        (1000, base),
        (5000, " ".join(base.split()[:-1] + ["other"])),
        (5001, invented(13, 5)),
        (5002, invented(13, 5)),
    ]


def document_rows(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    return [(doc_id, text, None, "clash", None, "clash") for doc_id, text in texts]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()

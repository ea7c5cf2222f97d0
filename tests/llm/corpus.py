"""Small test corpora. All text is synthetic."""

import re
from random import Random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "row key fingerprint component_id count first leader blocks stays emptied lines size rank shard origin"
CONFLICTING_COLUMNS = [
    *CONFLICTING_COLUMNS.split(),
    *"groups vector estimate kept n_words toxic fold score item_id start".split(),
    "a.b",
]

_SYLLABLES = "ba do ki lu men nar ost pe qui ran sel tu ver wo zé ür".split()


def generate_text(seed, num_words, line_words=40):
    """Generate sentences of random synthetic words from a seed."""
    rng = Random(seed)
    parts = []
    is_sentence_boundary = True
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.title() if is_sentence_boundary else word
        is_sentence_boundary = rng.random() < 0.1 or position % line_words == 0
        parts.append(
            word + "." * is_sentence_boundary + (" " if position % line_words else "\n")
        )
    return "".join(parts).strip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def documents(spark, records):
    """Build a DataFrame from texts (given sequential ids), ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(records)
    ]
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(3)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    (3, " \t\r\n\n ", None, "web"),
    (4, "One"),
    (5, "ONE  two\vTWO\fÉté été"),
    (None, generate_text(1, 90)),
    (None, None),
    (6, generate_text(2, 120)),
    (6, generate_text(2, 120)),
    (6, generate_text(3, 70)),
    (7, generate_text(2, 120)),
    (
        -(2**63),
        "a\x00b   c  d　 \x1c e\u0085 f 😀🏳️‍🌈 ▁x <s> 日本語。次の文 it's  <|endoftext|>y\r\n\r\n",
    ),
    (2**63 - 1, "same line\n" * 40),
    (8, generate_text(4, 60_000, line_words=20_000)),
    (9, "x" * 70_001 + " " * 3_001 + "=" * 999),
]

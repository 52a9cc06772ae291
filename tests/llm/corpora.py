"""Builders for small test corpora. All words, texts and addresses are synthetic."""

import random

from comeback.session import create_local_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wä".split()
_WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "it's  we'll\n\n'd 'S x'sy ''t !'re   end  ",
    "<|endoftext|> a<|endoftext|><|endoftext|>  <|endoftext",
    "Ünḯcode \U0001f600\U0001f600 ٣4 \x00\x1c\x85 日本語　x �",
    "a" * 3001 + " " + "-=" * 700 + " " * 300,
]


def make_words(seed, count):
    return random.Random(seed).choices(_WORDS, k=count)


def make_prose(seed, n_words=120):
    """Generate capitalized sentences, four per line."""
    words = make_words(seed, n_words)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def make_junk_text(seed, n_words=120):
    """Generate low-quality text: symbol-heavy, all caps, or formatted as a navigation menu."""
    pattern = ["{}###", "{}!!", "{} |"][seed % 3]
    text = " ".join(map(pattern.format, make_words(seed, n_words)))
    return text.upper() if seed % 3 == 1 else text


def make_documents_df(spark, rows, extra_columns=()):
    """Build a DataFrame from (id, text) or (id, text, lang, source) rows, plus `extra_columns`."""
    docs = create_local_df(
        spark, [(*row, "en", "site")[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def make_edge_case_rows():
    """Return rows covering edge-case texts, a very long text, a null ID and a duplicate row."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (2**62, make_prose(0, 30_000)),
        (None, make_prose(1)),
    ]
    return [
        *rows,
        *[(40, make_prose(2))] * 2,
        *((50 + n, make_prose(n, 7 * n)) for n in range(20)),
    ]

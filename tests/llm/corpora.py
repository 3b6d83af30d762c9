"""Small test corpora. All texts are synthetic."""

import random
import re

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CLASHING_COLUMNS = """key row text_hash size count hash group root node code rank slice shard block weight
    target copies score words first n_words kept fingerprint start label spans col draw""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two  words",
    "1234 5678 !!! ...",
    "no break here \x1c\x1f \x85 and\x00nul \U0001f600 K İ STRAßE ￿",
    "line\nline\n\n \nline\r\nline\r\n",
    "x" * 70_000,
    "a " * 400,
]


def words_of(text):
    return WORD.findall(text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words):
    """Generate sentences of random synthetic words, mixed with about 30% stop words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
    sentences = []
    while n_words:
        sentence_length = min(rng.randint(6, 14), n_words)
        words = [
            (
                rng.choice("the of and to in is it as".split())
                if rng.random() < 0.3
                else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
            )
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + "." + rng.choice("  \n"))
        n_words -= sentence_length
    return "".join(sentences).strip()


def numbered(texts, first_id=0):
    return [
        (first_id + i, text, "en", f"source{i % 3}") for i, text in enumerate(texts)
    ]


def make_edge_case_rows():
    """Build rows with edge-case and very long texts, nulls in each column, duplicate rows and IDs."""
    return [
        *numbered(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 60_000),
                *(generate_text(seed, 80) for seed in range(2, 12)),
            ]
        ),
        (100, generate_text(20, 70), None, None),
        (101, generate_text(21, 70), "de", "source0"),
        (101, generate_text(21, 70), "de", "source0"),
        (101, generate_text(22, 70), "de", "source1"),
        (None, generate_text(23, 70), "en", "source1"),
        (None, generate_text(2, 80), None, None),
        (None, None, None, None),
        (-(2**63), generate_text(3, 80), "en", "é"),
        (2**63 - 1, generate_text(4, 80), "en", "Z"),
    ]


def make_corpus(spark, rows, num_partitions=3):
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    docs_df = create_df(spark, SCHEMA, rows).repartition(num_partitions)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    )

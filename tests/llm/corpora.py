"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from orderdock.llm.corpus import TABLES
from tests.support import create_df

_SYLLABLES = "ka lo mi ne ru sa to vé wü za bor fen".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "two  words\n",
    "nul\0bytes\0\0",
    "no\u00a0break \u2003 wide\u0085space  \n\n end ",
    "日本語のテキスト 🙂🙃 İstanbul",
    "a" * 700,
    "la " * 300,
    "it's <|endoftext|>  <|endoftext|> 's",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "spans score n_words kept cut count label node bucket start curve shard slot ids part pool "
    "weight value first chosen _slice _salt"
).split()


def generate_prose(rng: Random, num_words: int) -> str:
    parts = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0]
        for _ in range(num_words)
    )
    return "".join(parts).rstrip()


def generate_low_quality_text(rng: Random, num_words: int) -> str:
    text = generate_prose(rng, num_words)
    return rng.choice(
        [text.upper(), text.replace(" ", "### "), f"{text.split()[0]} " * num_words]
    )


def replace_random_words(rng: Random, text: str, count: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def numbered(texts, seed: int = 0) -> dict[int, str | None]:
    """Key the texts by shuffled ids, some negative and some too large for a double to hold exactly."""
    ids = [n - 5 if n < 20 else 2**60 + n for n in range(len(texts))]
    Random(seed).shuffle(ids)
    return dict(zip(ids, texts))


def generate_corpus_with_duplicates(seed: int = 0) -> dict[int, str | None]:
    """Generate a corpus with exact and near duplicates, shared passages, periodic text and edge cases."""
    rng = Random(seed)
    originals = [generate_prose(rng, rng.randint(5, 300)) for _ in range(25)]
    passages = [
        generate_prose(rng, num_words) for num_words in (12, 19, 20, 21, 45, 90)
    ]
    long_text = generate_prose(rng, 70_000)
    texts = [
        *originals,
        *originals[:4],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        long_text,
        long_text[-900:],
    ]
    texts += [replace_random_words(rng, text, 2) for text in originals[3:12]]
    texts += [" ".join([passages[4]] * 3), originals[13].replace(" ", " \n ")]
    for passage in passages:
        for _ in range(8):
            prefix, suffix = (generate_prose(rng, rng.randint(0, 70)) for _ in range(2))
            texts.append(f"{prefix} {passage} {suffix}")
    return numbered(texts, seed)


def documents(spark, texts: dict[int, str | None]):
    """Build a documents DataFrame with null metadata and conflicting column names.

    It also has extra rows that the operators must ignore: exact duplicates, and copies with a
    null id or null text.
    """
    rows = [
        (
            doc_id,
            text,
            [None, "de", "en"][n % 3],
            f"s{min(n % 9, 5)}",
            len(text) if text else None,
        )
        for n, (doc_id, text) in enumerate(texts.items())
    ]
    rows += rows[:3]
    rows += [(None, *row[1:]) for row in rows[:2]]
    rows += [(row[0], None, *row[2:]) for row in rows[3:6]]
    df = create_df(spark, TABLES["documents"], rows).repartition(3)
    return df.withColumns(
        {name: F.lit("clash") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )

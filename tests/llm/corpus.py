"""Small synthetic corpora and reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa

# Names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "count",
    "length",
    "rank",
    "node",
    "address",
    "key",
    "blob",
    "size",
    "draw",
    "label",
    "a.b",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "one"),
    (903, "one"),
    (904, "same id, first text"),
    (904, "same id, second text"),
    (None, "no id at all"),
    (None, None),
    (-5, "ONE"),
    (2**62, "émoji 😀 and wide spaces \x00"),
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(number: int) -> str:
    syllables = "ba do ke li mu na po re si tu".split()
    return "".join(syllables[int(digit)] for digit in str(number))


def apply_word_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = word(rng.randrange(10**6))
    return " ".join(words)


def add_typos(text: str, seed: int, n_edits: int) -> str:
    """Add synthetic typos to the text using random character insertions, deletions and substitutions."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "X", "X" + text[pos]]) + text[pos + 1 :]
    return text


def documents(spark, rows, **columns):
    """Build a three-partition DataFrame from (ID, text) rows, adding ``columns`` and ``CLASHING_COLUMNS``."""
    table = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        **{
            name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


def collect_multiset(df, *columns) -> Counter:
    """Collect the selected columns as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def keeps_clashing_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, n: int = 5) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n, 0) + 1)}
        if words
        else set()
    )


def find_jaccard_edges(
    sets: list[set], threshold_pct: int = 75
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def min_component_ids(ids: list[int | None], edges) -> list[int | None]:
    components = [{n} for n in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]

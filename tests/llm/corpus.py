"""Synthetic documents and helpers for the tests."""

import io
import os
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' temporary or output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "_doc",
    "_VARIANT",
    "__doc",
    "node",
    "label",
    "bucket",
    "row",
    "_counts",
    "_cut",
    "_place",
    "_stratum",
    "stratum",
    "_kept_lines",
    "_scores",
    "_replaced",
    "count",
    "start",
    "quality",
    "a.b",
    "odd `name`",
    "n_words",
    "kept",
    "score",
    "n_removed",
    "removed_spans",
    "removed_lines",
    "cluster",
    "n_tokens",
    "contaminated",
)


def get_sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sé",
        "zor",
        "ñi",
        "pa",
        "quel",
        "da",
        "vi",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(f"{word}." if i % 9 == 8 else word for i, word in enumerate(words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at ``positions`` with placeholders."""
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering null and duplicate ids, exact duplicates, and null, empty, blank, unusual and long text."""
    duplicate_text = generate_text("twice", 120)
    special_chars = "\x00nul   İß 𝔘 \x1c\x85 é\tTAB\x0bVT\x0cFF\r\nCRLF \\ 日本語"
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t \n"),
        (9004, "word"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, generate_text("one of two", 70)),
        (9006, generate_text("other of two", 70)),
        (None, generate_text("no id", 90)),
        (None, generate_text("one of two", 70)),
        (None, None),
        (-7, special_chars),
        (2**62, "y" * 70_000),
        (9007, generate_text("very long", 40_000)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], **constants: object
) -> DataFrame:
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return df.withColumns({name: lit(value) for name, value in constants.items()})


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    rows: Sequence, *overwritten_cols: str
) -> None:
    for row in rows:
        assert len(set(row.__fields__)) == len(row.__fields__)
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
            overwritten_cols
        )


def deduplicate_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct documents sorted by id, nulls last."""
    return sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def count_by_columns(rows: Iterable, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def count_shuffled_rows(collected_df: DataFrame) -> float:
    """Count the rows shuffled in the executed plan. The DataFrame must already have been collected."""
    with redirect_stdout(io.StringIO()) as plan:
        collected_df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def find_components(nodes: Sequence, pairs: Iterable[tuple], is_edge: Callable) -> dict:
    """Map each node to the first of ``nodes`` in its connected component, using union-find."""
    parent = {node: node for node in nodes}
    position = {node: i for i, node in enumerate(nodes)}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for pair in pairs:
        first, second = sorted(map(find, pair), key=position.get)
        if first != second and is_edge(*pair):
            parent[second] = first
    return {node: find(node) for node in nodes}

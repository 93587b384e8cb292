"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions.

Lines are normalized to lowercase words without punctuation, and identical lines collapse into one node. Each node gets
a 128-bit SimHash in four blocks, where each bit is a majority vote over the line's distinct word bigrams. The
projections are sparse: a bigram's hash assigns it to one block, and it contributes only to that block's bits.

By the pigeonhole principle, two lines match on a whole block if they differ in fewer than four bigrams, or their
signatures differ in fewer than four bits. Blocks with fewer than three votes are not used as blocking keys, since
unrelated lines would collide. Short lines and lines with more differences are matched by the blocking keys from
``line_keys``, which are sized from the similarity threshold. A join on all keys generates candidate pairs, which are
then verified by edit similarity.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loanloom.functions import exprs
from loanloom.llm.documents import (
    KEY,
    annotate,
    select_keyed_texts,
    temp_column_name,
    store,
    text_or_empty,
)
from loanloom.llm.edit_similarity import is_similar, lengths_allow
from loanloom.llm.expressions import let
from loanloom.llm.line_keys import build_blocking_keys
from loanloom.llm.linking import cluster_linked_nodes, filter_shared_buckets

_WORD = r"[\p{L}\p{N}\p{M}]+"

# Match a run of single-spaced words at once. The possessive quantifier disables backtracking, so stack usage doesn't
# grow with the number of words.
_PHRASE = f"{_WORD}(?: {_WORD})*+"

_NUM_BLOCKS = 4
_MIN_VOTES = 3

# A signature is two 64-bit halves, and a block takes 16 bits from each. A single sum counts the votes for eight bits in
# byte-wide lanes. Biasing a lane by 2 ** 6 minus the majority threshold sets bit 6 exactly when there is a majority,
# for up to _MAX_VOTES votes.
_LANE_MASK = f"{0x0101_0101_0101_0101}L"
_MAJORITY_BIT = 6
_MAX_VOTES = 126

# Buckets that a single pivot doesn't connect contain mostly unrelated lines, so further passes would prune few pairs.
_PIVOT_GROWTH = 4096

_LINE_POSITION_EXPR = "struct(doc, variant, line_no)"


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep only the first occurrence, by ``doc_id`` and line number, in each connected component of similar lines.

    Lines without a letter or digit are always kept, null texts stay null, and a document may end up empty. Duplicate
    rows are treated as one document and keep the same lines. Null ids sort last.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        similarity: Minimum similarity (1 - edit distance / longer length) for two normalized lines to be linked.

    Returns:
        Every row of ``docs`` with its deduplicated ``text``, its original line count ``n_lines``, and the zero-based
        indices of its ``removed_lines``. Existing columns with these names are replaced.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    lines = distinct_lines(select_keyed_texts(docs)).withColumn(
        "node", monotonically_increasing_id()
    )
    lines = store(lines.withColumn("hint", length("content")), "contents")
    contents = lines.select("node", "content", "hint")
    char_keys = build_blocking_keys(contents, similarity)
    signatures = store(_compute_simhashes(contents), "signatures")
    simhash_keys = signatures.select(
        "node", explode(_block_keys()).alias("bucket")
    ).filter("bucket >= 0")
    members = store(
        filter_shared_buckets(
            simhash_keys.union(char_keys), mostly_alone=True
        ).distinct(),
        "members",
    )
    predicates = (
        partial(predicate, similarity) for predicate in (is_similar, lengths_allow)
    )
    labels = cluster_linked_nodes(
        members, contents, *predicates, pivot_growth=_PIVOT_GROWTH, has_crowds=True
    )

    first_occurrences = (
        lines.join(labels, "node")
        .groupBy("label")
        .agg(*exprs(f"min({_LINE_POSITION_EXPR}) AS first"))
        .select("first.*")
    )
    kept_lines_col = temp_column_name(docs, "kept_lines")
    kept_lines_by_doc = first_occurrences.groupBy(*KEY).agg(
        collect_list("line_no").alias(kept_lines_col)
    )
    return _keep_lines(
        annotate(docs, store(kept_lines_by_doc, "survivors")), kept_lines_col
    )


def distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the first position and ``content`` of each distinct normalized line that contains a word."""
    lines = texts.select(*KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
    content = array_join(regexp_extract_all(lower("line"), lit(_PHRASE), 0), " ")
    # Wrap the content in a generator so that Spark doesn't recompute it for the filter.
    normalized = lines.select(
        *KEY, "line_no", explode(array(content)).alias("content")
    ).filter("content <> ''")
    return (
        normalized.groupBy("content")
        .agg(*exprs(f"min({_LINE_POSITION_EXPR}) AS first"))
        .select("first.*", "content")
    )


def _compute_simhashes(contents: DataFrame) -> DataFrame:
    """Compute the two 64-bit SimHash halves and the packed vote counts ``n_votes`` for each ``node``."""
    features = let(let(split("content", " "), _bigram_hashes), _select_simhash_features)
    halves = range(2)
    shifts = range(8)
    block_mask = "shiftleft(65535L, 16 * CAST(shiftrightunsigned(voter, 62) AS INT))"
    # The feature expression doesn't support codegen. A separate generator preserves codegen for the loop over features.
    node_features = contents.select("node", explode(array(features)).alias("voters"))
    votes = node_features.select("node", explode("voters").alias("voter")).selectExpr(
        "node",
        f"{block_mask} AS block",
        *(f"xxhash64(voter, {half}) & {block_mask} AS vote_{half}" for half in halves),
    )
    sum_exprs = (
        f"sum(shiftright(vote_{half}, {s}) & {_LANE_MASK}) AS ones_{half}_{s}"
        for half in halves
        for s in shifts
    )
    vote_counts = votes.groupBy("node").agg(
        *exprs(f"sum(block & {_LANE_MASK}) AS n_votes", *sum_exprs)
    )

    def build_majority_expr(half: int) -> str:
        bias = f"(~shiftright(n_votes, 1) & {2**_MAJORITY_BIT - 1} * {_LANE_MASK})"
        bits = (
            f"shiftleft(shiftright(ones_{half}_{s} + {bias}, {_MAJORITY_BIT}) & {_LANE_MASK}, {s})"
            for s in shifts
        )
        return f"{' | '.join(bits)} AS half_{half}"

    return vote_counts.selectExpr("node", "n_votes", *map(build_majority_expr, halves))


def _bigram_hashes(words: Column) -> Column:
    """Hash each word bigram. The last word is also hashed on its own."""
    return zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda word, next_word: xxhash64(word, next_word),
    )


def _select_simhash_features(pairs: Column) -> Column:
    distinct_hashes = array_distinct(pairs)
    return when(size(pairs) <= _MAX_VOTES, distinct_hashes).otherwise(
        let(sort_array(distinct_hashes), _smallest_hashes_per_block)
    )


def _smallest_hashes_per_block(ordered: Column) -> Column:
    """Keep the ``_MAX_VOTES`` smallest hashes per block, which avoids lane overflow and samples the whole line."""

    def is_within_limit(feature: Column, i: Column) -> Column:
        return ~shiftright(feature, 62).eqNullSafe(
            shiftright(get(ordered, i - _MAX_VOTES), 62)
        )

    return F.filter(ordered, is_within_limit)


def _block_keys() -> Column:
    """Build one key per SimHash block: its 32 bits prefixed with the block index, or -1 if it has too few votes."""

    def build_key_expr(block: int) -> str:
        n_votes, high, low = (
            f"shiftright({name}, {16 * block})"
            for name in ("n_votes", "half_0", "half_1")
        )
        bits = f"{block << 32}L | shiftleft({high} & 65535, 16) | ({low} & 65535)"
        return f"IF(({n_votes} & 255) >= {_MIN_VOTES}, {bits}, -1)"

    return array(*exprs(*map(build_key_expr, range(_NUM_BLOCKS))))


def _keep_lines(docs: DataFrame, kept_lines_col: str) -> DataFrame:
    """Remove the lines whose index isn't listed in ``kept_lines_col``. Lines without words are always kept."""

    def filter_lines(lines: Column) -> Column:
        indices = sequence(lit(0), size(lines) - 1)
        removal_candidates = array_except(indices, coalesce(kept_lines_col, array()))
        return let(
            F.filter(removal_candidates, lambda i: lower(lines[i]).rlike(_WORD)),
            lambda removed: struct(
                array_join(
                    transform(array_except(indices, removed), lambda i: lines[i]), "\n"
                ).alias("text"),
                size(lines).alias("n_lines"),
                removed.alias("removed_lines"),
            ),
        )

    result = col(kept_lines_col)
    columns = {
        "text": when(col("text").isNotNull(), result["text"]),
        "n_lines": when(text_or_empty() != "", result["n_lines"])
        .otherwise(0)
        .cast("long"),
        "removed_lines": result["removed_lines"],
    }
    return (
        docs.withColumn(kept_lines_col, let(split(text_or_empty(), "\n"), filter_lines))
        .withColumns(columns)
        .drop(kept_lines_col)
    )
